-- uses: baseline_sweep_winners
WITH won AS (
    SELECT holdout_weeks, selected_model, count(*) AS n_skus, sum(total_actual) AS total_actual
    FROM baseline_sweep_winners GROUP BY ALL
)
SELECT won.*, round(100 * total_actual / volume + 1e-9, 1) AS pct_volume
FROM won JOIN (SELECT holdout_weeks, sum(total_actual) AS volume FROM won GROUP BY ALL) USING (holdout_weeks)
