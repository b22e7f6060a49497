-- The capped vintages as the evaluation and as the production run know them.
-- uses: accepted_forecasts, naive_vintages, weekly_demand
WITH known AS (
    SELECT * FROM (SELECT *, unnest([DATE '2026-03-03', DATE '2026-03-04']) AS as_of FROM accepted_forecasts)
    WHERE forecast_run_date < as_of OR forecast_run_date = as_of AND model_name != 'naive_4wk_avg'
    UNION ALL
    SELECT *, forecast_run_date FROM naive_vintages
)
SELECT known.* REPLACE (
        greatest(if(forecast_value > 3 * winsor_ref_p75, 3 * winsor_ref_p75, forecast_value), 0) AS forecast_value
    ),
    known.forecast_value AS uncapped_value,
    forecast_run_date = max(forecast_run_date) OVER (PARTITION BY as_of, model_name) AS is_latest
FROM known LEFT JOIN (SELECT DISTINCT sku, winsor_ref_p75 FROM weekly_demand) USING (sku)
