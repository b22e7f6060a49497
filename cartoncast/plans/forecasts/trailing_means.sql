-- Ten weeks of forecasts from each simple model at each holdout up to 15 weeks.
-- uses: weekly_demand
WITH per_holdout AS (
    SELECT *, (SELECT max(week_start) FROM weekly_demand) AS last_week, unnest(range(16)) AS holdout_weeks
    FROM weekly_demand WHERE has_min_history AND is_active
),
per_model AS (
    SELECT *, last_week - 7 * holdout_weeks::INTEGER AS train_end_week,
        unnest(['naive_4wk_avg', 'mean_13wk', 'last_week']) AS model_name, unnest([4, 13, 1]) AS n_averaged
    FROM per_holdout
),
means AS (
    SELECT holdout_weeks, model_name, sku, train_end_week, avg(net_qty_unconstrained) AS forecast_value,
        1.645 * coalesce(stddev_samp(net_qty_unconstrained), 0) AS margin
    FROM per_model
    WHERE train_end_week - week_start BETWEEN 0 AND 7 * n_averaged - 1
    GROUP BY ALL
)
SELECT holdout_weeks, model_name, sku, train_end_week + unnest(range(7, 71, 7))::INTEGER AS forecast_week_start,
    forecast_value, greatest(forecast_value - margin, 0) AS lower_bound, forecast_value + margin AS upper_bound,
    train_end_week
FROM means
