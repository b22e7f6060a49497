-- uses: inventory_snapshot, screened_lines
SELECT snapshot_date, stock.sku, sku_status, inventory_qty, coalesce(sum(net_qty), 0) / 14 AS avg_daily_sales_14d,
    inventory_qty / nullif(avg_daily_sales_14d, 0) AS stock_in_days
FROM inventory_snapshot AS stock
LEFT JOIN (FROM screened_lines WHERE verdict IN ('demand', 'unnamed'))
    ON shop_sku = stock.sku AND order_date BETWEEN snapshot_date - 14 AND snapshot_date - 1
GROUP BY 1, 2, 3, 4
