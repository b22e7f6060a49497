WITH all_lines AS (SELECT * FROM order_lines),
first_table AS MATERIALIZED (
    WITH order_lines AS (SELECT * FROM all_lines WHERE last_updated_at < TIMESTAMP '2026-03-02')
    SELECT * FROM $sku_labels
),
second_labels AS MATERIALIZED (
    WITH order_lines AS (
        SELECT * FROM all_lines
        WHERE last_updated_at < TIMESTAMP '2026-03-04'
            AND last_updated_at > ALL (SELECT last_updated_at FROM first_table)
    )
    SELECT * FROM $sku_labels
),
second_table AS MATERIALIZED (
    SELECT * FROM second_labels UNION ALL SELECT * FROM first_table ANTI JOIN second_labels USING (sku)
),
third_labels AS MATERIALIZED (
    WITH order_lines AS (SELECT * FROM all_lines WHERE last_updated_at > ALL (SELECT last_updated_at FROM second_table))
    SELECT * FROM $sku_labels
)
SELECT * FROM third_labels UNION ALL SELECT * FROM second_table ANTI JOIN third_labels USING (sku)
