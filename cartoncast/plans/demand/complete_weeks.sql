-- uses: daily_demand
SELECT sku, date_trunc('week', sales_date)::DATE AS week_start,
    sum(net_qty_raw)::BIGINT AS net_qty_raw,
    sum(net_qty_unconstrained ORDER BY sales_date) AS net_qty_unconstrained,
    count(*) FILTER (is_low_stock) AS low_stock_days
FROM daily_demand
GROUP BY ALL
HAVING count(*) = 7
