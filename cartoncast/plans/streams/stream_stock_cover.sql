-- uses: daily_stock_job
SELECT sku, inventory_qty, avg_daily_sales_14d, stock_in_days FROM daily_stock_job
