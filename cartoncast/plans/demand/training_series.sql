-- uses: weekly_demand
SELECT sku, week_start, net_qty_unconstrained, train_end_week
FROM (SELECT *, max(week_start) OVER () - 70 AS train_end_week FROM weekly_demand)
WHERE has_min_history AND is_active AND week_start <= train_end_week
