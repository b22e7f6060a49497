-- uses: daily_demand, sku_labels
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT is_low_stock) OVER (PARTITION BY sku ORDER BY sales_date) AS n_stocked_before
    FROM daily_demand
)
SELECT sku, min(sales_date) AS start_date, max(sales_date) AS end_date, count(*) AS n_days,
    count(*) FILTER (in_launch_window) AS n_launch_days,
    sum(net_qty_raw)::BIGINT AS sold_qty,
    sum(net_qty_unconstrained - net_qty_raw) AS lost_qty,
    lost_qty * unit_conversion AS lost_units,
    max(sales_date) = (SELECT max(sales_date) FROM daily_demand) AS is_open
FROM numbered JOIN sku_labels USING (sku)
WHERE is_low_stock
GROUP BY sku, n_stocked_before, unit_conversion
