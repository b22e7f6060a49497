-- uses: baseline_sweep_winners
SELECT sku, count(*) AS n_settings, count(*) FILTER (rate >= 0.5) AS n_hard_settings,
    min(rate) AS min_extreme_rate, max(rate) AS max_extreme_rate,
    count(DISTINCT selected_model) AS n_winning_models, n_hard_settings = 8 AS always_hard
FROM (SELECT *, winner_extreme_weeks / n_weeks_scored AS rate FROM baseline_sweep_winners)
GROUP BY sku
