-- uses: chosen_model_totals, bootstrap_totals, sku_labels, sku_lifecycle, model_divergence
SELECT sku, sku_description, brand_category_key, totals.* EXCLUDE (sku), unit_conversion,
    round(forecast_total_qty * unit_conversion, 1) AS forecast_total_unit,
    first_sale_date,
    round((coalesce(window_start_week, DATE '2026-03-04') - first_sale_date) / 7, 1) AS sku_age_weeks,
    n_oos_days_total, n_models_comparable,
    round(divergence_ratio + 1e-9, 2) AS model_divergence_ratio,
    coalesce(spread.model_divergence, 'n/a (single model)') AS model_divergence
FROM (SELECT * FROM chosen_model_totals UNION ALL BY NAME SELECT * FROM bootstrap_totals) AS totals
LEFT JOIN sku_labels USING (sku)
LEFT JOIN sku_lifecycle USING (sku)
LEFT JOIN model_divergence AS spread USING (sku)
