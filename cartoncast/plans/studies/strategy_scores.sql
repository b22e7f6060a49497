-- The winner payoff, provided that the fitted models' forecasts are among the delivered ones.
-- uses: scored_weeks
WITH by_winner AS (
    SELECT scored_weeks.* FROM scored_weeks JOIN winner_history USING (sku)
    WHERE model_name = selected_model AND evaluation_run_date = (
        SELECT max(evaluation_run_date) FROM winner_history WHERE evaluation_run_date < week_start
    )
),
by_fallback AS (SELECT * FROM scored_weeks WHERE model_name = 'ext_foundation'),
by_naive AS (SELECT * FROM scored_weeks WHERE model_name = 'naive_4wk_avg')
SELECT strategy, count(DISTINCT sku) AS n_skus,
    (SELECT count(DISTINCT sku) FROM scored_weeks) - count(DISTINCT sku) AS n_skus_left_out,
    count(*) AS n_weeks, avg(is_extreme_week::INTEGER) AS extreme_week_rate,
    sum(abs_err) / nullif(sum(actual), 0) AS wape
FROM (
    SELECT 'winner' AS strategy, * FROM by_winner
    UNION ALL SELECT 'fallback', * FROM by_fallback
    UNION ALL SELECT 'naive', * FROM by_naive
)
SEMI JOIN by_winner USING (sku, week_start)
SEMI JOIN by_fallback USING (sku, week_start)
SEMI JOIN by_naive USING (sku, week_start)
GROUP BY strategy
