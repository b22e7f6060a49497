-- The benchmark's vintages of the evaluation and of the production run.
-- uses: trailing_means
SELECT * EXCLUDE (holdout_weeks, train_end_week), 0.9::DOUBLE AS confidence_level,
    if(holdout_weeks = 10, DATE '2026-03-03', DATE '2026-03-04') AS forecast_run_date, train_end_week
FROM trailing_means
WHERE model_name = 'naive_4wk_avg' AND holdout_weeks IN (0, 10)
