-- uses: complete_weeks, weekly_demand
WITH blind AS (
    SELECT sku, nullif(list_sort(list(net_qty_unconstrained))[ceil(0.75 * count(*))::BIGINT], 0) AS p75
    FROM (SELECT *, min(week_start) OVER (PARTITION BY sku) AS first_week FROM complete_weeks)
    WHERE low_stock_days <= 3
        AND week_start BETWEEN first_week + 14 AND (SELECT max(week_start) - 70 FROM complete_weeks)
    GROUP BY sku
)
SELECT sku, sum(given.net_qty_unconstrained) AS demand_before,
    sum(least(uncapped.net_qty_unconstrained, 3 * p75)) AS demand_after,
    winsor_ref_p75 AS ref_p75_before, round(p75 + sign(p75) * 1e-9, 1) AS ref_p75_after
FROM weekly_demand AS given JOIN complete_weeks AS uncapped USING (sku, week_start) LEFT JOIN blind USING (sku)
GROUP BY ALL
