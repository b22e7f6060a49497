-- uses: entry_metrics
WITH leaders AS (
    SELECT DISTINCT ON (contest, sku) * FROM entry_metrics
    WHERE n_weeks_scored >= 6 AND round(total_actual, 9) > 0
    ORDER BY contest, sku, n_extreme_weeks, round(total_abs_pct_err, 9), round(wape, 9) NULLS FIRST, model_name
),
leader AS (
    SELECT *, ntile(4) OVER (PARTITION BY contest ORDER BY round(total_actual, 9) DESC, sku) AS quartile FROM leaders
),
naive AS (SELECT * FROM entry_metrics WHERE model_name = 'naive_4wk_avg')
SELECT contest, sku,
    CASE sign(leader.n_extreme_weeks - naive.n_extreme_weeks)
        WHEN -1 THEN leader.model_name
        WHEN 0 THEN if(round(leader.total_abs_pct_err, 9) < round(naive.total_abs_pct_err, 9), leader.model_name,
            naive.model_name)
        ELSE 'naive_4wk_avg'
    END AS selected_model,
    leader.total_actual,
    format('{} - {}_quarter_selling_sku', quartile, ['first', 'second', 'third', 'fourth'][quartile]) AS sales_category,
    leader.n_extreme_weeks AS winner_extreme_weeks, naive.n_extreme_weeks AS naive_extreme_weeks, leader.n_weeks_scored,
    leader.total_abs_pct_err AS winner_total_err, naive.total_abs_pct_err AS naive_total_err
FROM leader LEFT JOIN naive USING (contest, sku)
