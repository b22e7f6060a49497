-- uses: scoped_daily_sales, low_stock_days
WITH spans AS (
    SELECT sku, min(sales_date) AS first_day, max(max(sales_date)) OVER () AS last_day
    FROM scoped_daily_sales GROUP BY sku
),
ages AS (SELECT sku, first_day, unnest(range(last_day - first_day + 1))::INTEGER AS age FROM spans),
calendar AS (SELECT sku, first_day + age AS sales_date, age FROM ages)
SELECT sku, sales_date,
    coalesce(net_qty, 0) AS net_qty_raw,
    EXISTS (FROM low_stock_days AS low WHERE low.sku = calendar.sku AND inventory_date = sales_date) AS is_low_stock,
    age < 84 AS in_launch_window
FROM calendar LEFT JOIN scoped_daily_sales USING (sku, sales_date)
