-- uses: baseline_sweep_winners
SELECT holdout_weeks, coalesce(quartile, 'all') AS sales_category, count(*) AS n_skus, avg(rate) AS mean_extreme_rate,
    count(*) FILTER (rate >= 0.5) AS n_hard_skus, n_hard_skus / n_skus AS hard_share
FROM (
    SELECT holdout_weeks, sales_category AS quartile, winner_extreme_weeks / n_weeks_scored AS rate
    FROM baseline_sweep_winners
)
GROUP BY holdout_weeks, ROLLUP (quartile)
