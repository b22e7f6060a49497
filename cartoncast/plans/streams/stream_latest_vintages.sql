-- uses: accepted_forecasts
SELECT * FROM accepted_forecasts
WHERE (model_name, forecast_run_date)
    IN (SELECT model_name, max(forecast_run_date) FROM accepted_forecasts GROUP BY ALL)
