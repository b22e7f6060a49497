-- uses: accepted_forecasts, naive_vintages
SELECT model_name, forecast_run_date, count(*) AS n_rows, count(DISTINCT sku) AS n_skus,
    max(train_end_week) AS train_end_week, sum(forecast_value) AS total_value
FROM (
    SELECT * FROM accepted_forecasts ANTI JOIN naive_vintages USING (model_name, forecast_run_date)
    UNION ALL SELECT * FROM naive_vintages
)
GROUP BY ALL
