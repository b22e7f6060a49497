-- Scores the capped forecasts in "entries", which the caller defines with a "contest" key.
-- uses: weekly_demand
SELECT contest, model_name, entries.sku, week_start,
    net_qty_unconstrained AS actual, net_qty_raw AS actual_raw, low_stock_days, forecast_value AS predicted,
    week_start - train_end_week <= 70 AS in_order_window,
    predicted - actual AS err,
    abs(err) AS abs_err,
    abs_err / nullif(actual, 0) AS ape,
    round(lower_bound, 9) <= round(actual, 9) AND round(actual, 9) <= round(upper_bound, 9) AS in_interval,
    (upper_bound - lower_bound) / nullif(predicted, 0) AS rel_interval_width,
    if(round(actual, 9) > 0, round(ape, 9) > 0.5, round(predicted, 9) >= 5) AS is_extreme_week
FROM entries JOIN weekly_demand ON entries.sku = weekly_demand.sku AND forecast_week_start = week_start
WHERE low_stock_days <= 3
