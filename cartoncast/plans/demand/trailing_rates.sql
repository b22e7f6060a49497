-- Every day with the mean sales of earlier in-stock days, found by pairing it with each of them.
-- uses: daily_sales_spine
SELECT today.*,
    greatest(
        coalesce(avg(earlier.net_qty_raw) FILTER (today.sales_date - earlier.sales_date <= 28), 0),
        coalesce(avg(earlier.net_qty_raw), 0)
    ) AS all_days_rate,
    coalesce(avg(earlier.net_qty_raw) FILTER (today.sales_date - earlier.sales_date IN (7, 14, 21, 28)), 0)
        AS weekday_rate
FROM daily_sales_spine AS today
LEFT JOIN (SELECT * FROM daily_sales_spine WHERE NOT is_low_stock) AS earlier
    ON earlier.sku = today.sku AND earlier.sales_date BETWEEN today.sales_date - 56 AND today.sales_date - 1
GROUP BY ALL
