WITH cells AS (
    SELECT 'juice' AS log_name, line_no, recording_date, sku AS code, qty_merged AS quantity,
        concat(trim(brand, E' \t\n\r\f'), '-', trim(flavor, E' \t\n\r\f')) AS product_title
    FROM juice_log
    UNION ALL BY NAME
    SELECT 'disposable' AS log_name, line_no, recording_date, sku AS code, stock_merged AS quantity,
        product_name AS product_title, published AS sku_status, stock_in_days AS cover
    FROM disposable_log
    UNION ALL BY NAME
    SELECT 'house' AS log_name, line_no, recording_date, house_sku AS code, qty_merged AS quantity,
        product_title, stock_in_days AS cover
    FROM house_log
),
parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE) END
        FOR cell IN [quantity, cover]
    ] AS numbers
    FROM cells
)
SELECT log_name, line_no,
    CASE WHEN regexp_matches(recording_date, '^\d{4}-\d\d-\d\d')
        THEN try_cast(recording_date[:10] AS DATE) END AS snapshot_date,
    trim(code, E' \t\n\r\f') AS sku,
    product_title, sku_status,
    numbers[1] AS inventory_qty,
    if(log_name = 'juice' AND numbers[1] <= 0, 0, numbers[2]) AS stock_in_days,
    snapshot_date IS NOT NULL AND inventory_qty IS NOT NULL
        AND coalesce(lower(sku), '') NOT IN ('', 'none', 'nan') AS is_valid
FROM parsed
