-- uses: evaluation_entries, model_metrics, model_winners
WITH entries AS (
    SELECT evaluation_entries.* FROM evaluation_entries JOIN model_metrics USING (model_name, sku)
    WHERE coverage_rate >= 0.85 OR model_name = 'naive_4wk_avg'
)
SELECT ungated.selected_model, coalesce(gated.selected_model, 'naive_4wk_avg') AS gated_model,
    count(*) AS n_skus, sum(ungated.total_actual) AS total_actual
FROM model_winners AS ungated LEFT JOIN $entry_winners AS gated USING (sku)
GROUP BY ALL
