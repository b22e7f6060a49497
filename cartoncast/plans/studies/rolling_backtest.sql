-- uses: weekly_demand
WITH origins AS (
    SELECT sku, week_start AS train_end_week, 3 * winsor_ref_p75 AS cap,
        avg(net_qty_unconstrained) OVER last_four AS mean
    FROM weekly_demand
    WINDOW last_four AS (PARTITION BY sku ORDER BY week_start ROWS 3 PRECEDING)
    QUALIFY count(*) OVER last_four = 4
),
entries AS (
    SELECT train_end_week AS contest, 'naive_4wk_avg' AS model_name, sku, train_end_week,
        train_end_week + unnest(range(7, 71, 7))::INTEGER AS forecast_week_start,
        greatest(if(mean > cap, cap, mean), 0) AS forecast_value, mean AS lower_bound, mean AS upper_bound
    FROM origins
)
SELECT contest AS origin_week, count(DISTINCT sku) AS n_skus, count(*) AS n_weeks_scored,
    count(*) FILTER (is_extreme_week) AS n_extreme_weeks, sum(abs_err) / nullif(sum(actual), 0) AS wape
FROM $entry_scores
GROUP BY contest
