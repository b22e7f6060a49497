-- uses: daily_demand, current_forecasts
WITH run_rates AS (
    SELECT sku, sum(net_qty_unconstrained) / count(DISTINCT yearweek(sales_date)) * 10 AS total
    FROM daily_demand ANTI JOIN current_forecasts USING (sku)
    GROUP BY sku
    HAVING bool_or(net_qty_raw > 0 AND sales_date > DATE '2026-03-04' - 63)
)
SELECT sku, 'bootstrap_weekly_avg' AS selected_model, true AS is_fallback_model, DATE '2026-03-04' AS forecast_run_date,
    10::BIGINT AS n_forecast_weeks, round(total + sign(total) * 1e-9, 1) AS forecast_total_qty
FROM run_rates
