-- uses: sku_demand_totals, model_winners
SELECT sku, totals.sku_description, totals.selected_model, forecast_total_qty, model_divergence,
    winner_extreme_weeks / n_weeks_scored AS winner_extreme_rate,
    CASE
        WHEN model_divergence = '3 - models disagree' THEN if(winner_extreme_rate >= 0.5, 'both', 'disputed')
        WHEN winner_extreme_rate >= 0.5 THEN 'hard'
    END AS reason
FROM sku_demand_totals AS totals LEFT JOIN model_winners USING (sku)
WHERE reason IS NOT NULL
