-- uses: current_forecasts
SELECT sku, coalesce(selected_model, 'ext_foundation') AS chosen_model, selected_model IS NULL AS is_fallback_model
FROM (SELECT DISTINCT sku FROM current_forecasts)
LEFT JOIN (FROM winner_history WHERE evaluation_run_date = (SELECT max(evaluation_run_date) FROM winner_history))
    USING (sku)
