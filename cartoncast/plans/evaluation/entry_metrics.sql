-- uses: entry_scores
SELECT contest, model_name, sku,
    count(*) AS n_weeks_scored,
    count(*) FILTER (is_extreme_week) AS n_extreme_weeks,
    avg(is_extreme_week::INTEGER) AS extreme_week_rate,
    coalesce(sum(actual) FILTER (in_order_window), 0) AS total_actual,
    coalesce(sum(predicted) FILTER (in_order_window), 0) AS total_forecast,
    abs(total_forecast - total_actual) / nullif(total_actual, 0) AS total_abs_pct_err,
    avg(in_interval::INTEGER) AS coverage_rate,
    list(rel_interval_width ORDER BY rel_interval_width NULLS LAST)[(count(rel_interval_width) + 1) // 2]
        AS median_rel_interval_width,
    sum(abs_err) / nullif(sum(actual), 0) AS wape,
    sum(abs_err) / count(*) AS mae,
    sqrt(sum(err * err) / count(*)) AS rmse,
    avg(ape) FILTER (actual > 0) AS mape
FROM entry_scores
GROUP BY contest, model_name, sku
