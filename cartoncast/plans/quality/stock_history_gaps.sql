SELECT sku, dates[1] AS first_date, dates[-1] AS last_date, last_date - first_date + 1 AS expected_days,
    len(dates) AS n_days,
    list_max([dates[i + 1] - dates[i] - 1 FOR i IN range(1, len(dates))]) AS longest_gap_days
FROM (
    SELECT sku, list_sort(list(DISTINCT snapshot_date)) AS dates
    FROM stock_history WHERE avg_daily_sales_14d IS NOT NULL GROUP BY sku
)
WHERE n_days < expected_days
