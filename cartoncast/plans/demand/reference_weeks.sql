-- Per SKU, the demand of the weeks that may set its ceiling, in ascending order.
-- uses: complete_weeks
SELECT sku,
    coalesce(list_sort(list(net_qty_unconstrained) FILTER (week_start >= first_week + 14 AND low_stock_days <= 3)), [])
        AS quantities
FROM (SELECT *, min(week_start) OVER (PARTITION BY sku) AS first_week FROM complete_weeks)
GROUP BY sku
