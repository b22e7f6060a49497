-- uses: accepted_forecasts
SELECT revised.model_name, revised.sku, revised.forecast_run_date, count(*) AS n_weeks,
    sum(revised.forecast_value) AS current_total, sum(earlier.forecast_value) AS previous_total,
    sum(abs(revised.forecast_value - earlier.forecast_value)) AS abs_revision
FROM accepted_forecasts AS revised
ASOF JOIN accepted_forecasts AS earlier
    ON revised.model_name = earlier.model_name AND revised.sku = earlier.sku
    AND revised.forecast_week_start = earlier.forecast_week_start
    AND revised.forecast_run_date > earlier.forecast_run_date
GROUP BY ALL
