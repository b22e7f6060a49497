WITH cells AS (
    SELECT 'order_lines' AS table_name, 'sku' AS column_name, sku AS cell FROM order_lines
    UNION ALL SELECT 'order_lines', 'order_date', order_date::VARCHAR FROM order_lines
    UNION ALL SELECT 'order_lines', 'net_qty', net_qty::VARCHAR FROM order_lines
    UNION ALL SELECT 'order_lines', 'line_id', line_id::VARCHAR FROM order_lines
    UNION ALL SELECT 'product_categories', 'sku', sku FROM product_categories
    UNION ALL SELECT 'stock_history', 'sku_status', sku_status FROM stock_history
    UNION ALL SELECT 'forecast_vintages', 'sku', sku FROM forecast_vintages
),
rules (table_name, column_name, check_name) AS (VALUES
    ('order_lines', 'sku', 'not_null'), ('order_lines', 'order_date', 'not_null'),
    ('order_lines', 'net_qty', 'not_null'),
    ('order_lines', 'line_id', 'unique'), ('product_categories', 'sku', 'not_null'),
    ('product_categories', 'sku', 'unique'),
    ('stock_history', 'sku_status', 'accepted_values'), ('forecast_vintages', 'sku', 'not_null')
),
vetted AS (
    SELECT *,
        CASE check_name
            WHEN 'not_null' THEN cell IS NULL
            WHEN 'unique' THEN cell IS NOT NULL AND n > 1
            ELSE cell NOT IN ('active', 'draft', 'archived')
        END AS is_bad
    FROM rules LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
)
SELECT table_name, column_name, check_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (is_bad), 0)::BIGINT AS n_bad_rows, count(cell) FILTER (is_bad) AS n_bad_values
FROM vetted
GROUP BY ALL
