-- uses: current_forecasts, model_choice
SELECT sku, model_name AS selected_model, is_fallback_model, forecast_run_date,
    min(forecast_week_start) AS window_start_week, max(forecast_week_start) AS window_end_week,
    count(*) AS n_forecast_weeks, round(sum(forecast_value) + 1e-9, 1) AS forecast_total_qty
FROM current_forecasts JOIN model_choice USING (sku)
WHERE model_name = chosen_model AND forecast_week_start - train_end_week <= 70
GROUP BY ALL
