-- uses: daily_demand, weekly_demand
SELECT * FROM (
    SELECT 'day' AS grain, sku, sales_date AS period_start, net_qty_raw, net_qty_unconstrained FROM daily_demand
    UNION ALL SELECT 'week', sku, week_start, net_qty_raw, net_qty_unconstrained FROM weekly_demand
)
WHERE round(net_qty_unconstrained, 9) < 0
