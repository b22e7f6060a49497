-- uses: evaluation_entries, scored_weeks, model_metrics
WITH by_week AS (
    SELECT model_name, count(*) AS n_weeks, avg(in_interval::INTEGER) AS coverage_rate,
        avg((actual > upper_bound)::INTEGER) AS above_rate,
        list(rel_interval_width ORDER BY rel_interval_width NULLS LAST)[(count(rel_interval_width) + 1) // 2]
            AS median_rel_interval_width
    FROM scored_weeks
    JOIN (SELECT *, forecast_week_start AS week_start FROM evaluation_entries) USING (model_name, sku, week_start)
    GROUP BY model_name
),
by_sku AS (
    SELECT model_name, count(*) AS n_skus, count(*) FILTER (coverage_rate < 0.85) AS n_undercovered_skus
    FROM model_metrics GROUP BY model_name
)
SELECT * FROM by_week JOIN by_sku USING (model_name)
