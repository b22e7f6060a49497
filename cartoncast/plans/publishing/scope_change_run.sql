WITH listed AS (SELECT * FROM forecast_scope)
SELECT * FROM (
    WITH forecast_scope AS (
        SELECT * FROM listed UNION ALL VALUES ('MOSSVANE_E-LIQUID'), ('ZEMBRY 7K_DISPOSABLES'), ('VYRNO_DEVICES')
    ),
    winner_history AS MATERIALIZED (
        SELECT sku, DATE '2026-03-03' AS evaluation_run_date, selected_model FROM $model_winners
    )
    SELECT sku, sku_raw, brand_category_key, selected_model, is_fallback_model, forecast_run_date,
        forecast_total_qty, forecast_total_unit
    FROM $base_demand
)
