-- uses: current_forecasts, model_choice, chosen_model_totals
SELECT model_choice.*, string_agg(DISTINCT model_name, ',' ORDER BY model_name) AS available_models
FROM model_choice ANTI JOIN chosen_model_totals USING (sku) JOIN current_forecasts USING (sku)
GROUP BY ALL
