-- uses: trailing_rates
SELECT sku, count(*) AS n_test_days, sum(net_qty_raw)::BIGINT AS actual_qty,
    sum(all_days_rate) AS all_days_qty, sum(weekday_rate) AS weekday_qty,
    sqrt(avg((all_days_rate - net_qty_raw) ** 2)) AS all_days_rmse,
    sqrt(avg((weekday_rate - net_qty_raw) ** 2)) AS weekday_rmse
FROM trailing_rates
WHERE NOT is_low_stock AND NOT in_launch_window
GROUP BY sku
