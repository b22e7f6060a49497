-- uses: vetted_deliveries
SELECT model_name, forecast_run_date, sku, forecast_week_start, n_copies, verdict FROM vetted_deliveries
