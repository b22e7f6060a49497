-- uses: sku_labels, low_stock_days, daily_demand, weekly_demand
WITH checked AS (
    SELECT 'sku_labels' AS table_name, sku, DATE '2000-01-01' AS period, 0::DOUBLE AS qty, 1 AS step FROM sku_labels
    UNION ALL SELECT 'low_stock_days', sku, inventory_date, 0, 1 FROM low_stock_days
    UNION ALL SELECT 'daily_demand', sku, sales_date, net_qty_unconstrained, 1 FROM daily_demand
    UNION ALL SELECT 'weekly_demand', sku, week_start, net_qty_unconstrained, 7 FROM weekly_demand
),
violations AS (
    SELECT table_name, 'not_null' AS check_name FROM checked WHERE sku IS NULL OR period IS NULL
    UNION ALL SELECT table_name, 'unique' FROM checked GROUP BY table_name, sku, period HAVING count(*) > 1
    UNION ALL SELECT table_name, 'no_gaps' FROM checked GROUP BY table_name, sku, step
        HAVING count(*) != (max(period) - min(period)) // step + 1
    UNION ALL SELECT table_name, 'non_negative' FROM checked WHERE round(qty, 9) < 0
    UNION ALL SELECT table_name, 'monday_start' FROM checked WHERE isodow(period) != 1
),
rules AS (
    SELECT table_name, unnest(checks) AS check_name
    FROM (VALUES
        ('sku_labels', ['not_null', 'unique']),
        ('low_stock_days', ['unique']),
        ('daily_demand', ['not_null', 'unique', 'no_gaps', 'non_negative']),
        ('weekly_demand', ['not_null', 'unique', 'no_gaps', 'non_negative', 'monday_start'])
    ) AS suites (table_name, checks)
)
SELECT table_name, check_name, coalesce(sizes.n, 0) AS n_rows, coalesce(found.n, 0) AS n_violations,
    found.n IS NULL AS passed
FROM rules
LEFT JOIN (SELECT table_name, count(*) AS n FROM checked GROUP BY ALL) AS sizes USING (table_name)
LEFT JOIN (SELECT *, count(*) AS n FROM violations GROUP BY ALL) AS found USING (table_name, check_name)
