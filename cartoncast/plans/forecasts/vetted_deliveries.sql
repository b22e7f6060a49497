-- The distinct delivered rows with their number of copies and verdict.
WITH flawed AS (
    SELECT *,
        CASE
            WHEN sku IS NULL OR forecast_week_start IS NULL OR train_end_week IS NULL OR (
                isfinite(forecast_value) AND isfinite(lower_bound) AND isfinite(upper_bound)
                    AND isfinite(confidence_level)
            ) IS NOT TRUE THEN 'incomplete'
            WHEN isodow(forecast_week_start) != 1 OR isodow(train_end_week) != 1
                OR forecast_week_start <= train_end_week
                THEN 'off_grid'
        END AS flaw
    FROM (SELECT *, count(*) AS n_copies FROM forecast_vintages GROUP BY ALL)
)
SELECT * EXCLUDE (flaw),
    coalesce(flaw, if(count(*) FILTER (flaw IS NULL) OVER same_forecast > 1, 'conflict', 'accepted')) AS verdict
FROM flawed
WINDOW same_forecast AS (PARTITION BY model_name, forecast_run_date, sku, forecast_week_start)
