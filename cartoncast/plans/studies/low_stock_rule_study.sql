-- uses: daily_demand
WITH readings AS (SELECT * FROM stock_history),
wide AS (
    WITH stock_history AS (SELECT * REPLACE (if(stock_in_days <= 1, 0, inventory_qty) AS inventory_qty) FROM readings)
    SELECT * FROM $daily_demand
)
SELECT sku, sum(narrow.net_qty_raw)::BIGINT AS raw_qty,
    count(*) FILTER (narrow.is_low_stock) AS strict_low_days, count(*) FILTER (wide.is_low_stock) AS wide_low_days,
    sum(narrow.net_qty_unconstrained) AS strict_demand, sum(wide.net_qty_unconstrained) AS wide_demand
FROM daily_demand AS narrow JOIN wide USING (sku, sales_date)
GROUP BY sku
