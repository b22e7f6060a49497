-- uses: vintages_by_run
WITH entries AS (
    SELECT (forecast_week_start - train_end_week) // 7 AS contest, *
    FROM vintages_by_run WHERE as_of = DATE '2026-03-03'
)
SELECT model_name, contest AS lead_weeks, count(*) AS n_weeks, avg(is_extreme_week::INTEGER) AS extreme_week_rate,
    sum(abs_err) / nullif(sum(actual), 0) AS wape, sum(err) / nullif(sum(actual), 0) AS bias
FROM $entry_scores
GROUP BY ALL
