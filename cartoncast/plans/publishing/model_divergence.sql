-- uses: current_forecasts
WITH per_sku AS (
    SELECT sku, list(total) AS totals
    FROM (
        SELECT sku, sum(forecast_value) AS total FROM current_forecasts
        WHERE forecast_week_start - train_end_week <= 70 GROUP BY sku, model_name
    )
    GROUP BY sku
)
SELECT sku, len(totals) AS n_models_comparable, list_min(totals) AS min_model_total,
    list_max(totals) AS max_model_total,
    (max_model_total - min_model_total) / nullif(list_avg(totals), 0) AS divergence_ratio,
    CASE
        WHEN divergence_ratio IS NULL OR len(totals) < 2 THEN 'n/a (single model)'
        WHEN round(divergence_ratio, 9) <= 0.25 THEN '1 - models agree'
        WHEN round(divergence_ratio, 9) <= 0.75 THEN '2 - medium'
        ELSE '3 - models disagree'
    END AS model_divergence
FROM per_sku
