-- uses: weekly_demand
SELECT sku, count(*) AS n_weeks, count(sold) AS n_selling_weeks,
    n_weeks / nullif(n_selling_weeks, 0) AS demand_interval,
    (stddev_pop(sold) / avg(sold)) ** 2 AS squared_variation,
    CASE
        WHEN n_selling_weeks = 0 THEN 'no demand'
        WHEN demand_interval < 1.32 AND round(squared_variation, 9) < 0.49 THEN 'smooth'
        WHEN demand_interval < 1.32 THEN 'erratic'
        WHEN round(squared_variation, 9) < 0.49 THEN 'intermittent'
        ELSE 'lumpy'
    END AS pattern
FROM (SELECT sku, CASE WHEN net_qty_unconstrained > 0 THEN net_qty_unconstrained END AS sold FROM weekly_demand)
GROUP BY sku
