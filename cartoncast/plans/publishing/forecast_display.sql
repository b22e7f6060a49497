-- uses: weekly_demand, current_forecasts, sku_labels, base_demand
WITH actuals AS (
    SELECT *, week_start AS ds, unnest((SELECT list(DISTINCT model_name) FROM current_forecasts)) AS model_name
    FROM weekly_demand
),
matched AS (
    SELECT *, coalesce(unit_conversion, 1) AS units
    FROM actuals
    FULL JOIN (SELECT *, forecast_week_start AS ds FROM current_forecasts) USING (model_name, sku, ds)
    LEFT JOIN sku_labels USING (sku)
    LEFT JOIN (SELECT sku, selected_model FROM base_demand) USING (sku)
)
SELECT model_name, sku, sku_description, selected_model, ds,
    units * net_qty_raw AS actual, units * net_qty_unconstrained AS actual_unconstrained, low_stock_days,
    units * winsor_cap_qty AS winsor_cap_qty, units * forecast_value AS forecast_value,
    units * lower_bound AS lower_bound, units * upper_bound AS upper_bound,
    unit_conversion, confidence_level, forecast_run_date, train_end_week,
    if(week_start IS NULL, 'forecast only', if(forecast_week_start IS NULL, 'train (history)', 'test (holdout)'))
        AS period
FROM matched
