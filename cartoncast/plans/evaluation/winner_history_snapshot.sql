-- uses: model_winners
SELECT * FROM winner_history WHERE evaluation_run_date != DATE '2026-03-03'
UNION ALL
SELECT sku, DATE '2026-03-03', 10, selected_model FROM model_winners
