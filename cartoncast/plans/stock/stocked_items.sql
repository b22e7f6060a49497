-- uses: product_variants
WITH items AS (
    SELECT DISTINCT ON (inventory_item_id) * FROM product_variants
    WHERE variant_sku != 'none'
    ORDER BY inventory_item_id, payload_id, variant_index
),
levels AS (
    SELECT try_cast(record ->> 'inventory_item_id' AS BIGINT) AS inventory_item_id,
        coalesce(sum(try_cast(record ->> 'available' AS BIGINT)), 0) AS available
    FROM (SELECT try_cast(body AS JSON) AS record FROM level_payloads)
    WHERE json_type(record, '$.inventory_item_id') IN ('BIGINT', 'UBIGINT')
        AND coalesce(json_type(record, '$.available'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    GROUP BY 1
)
SELECT * FROM items LEFT JOIN levels USING (inventory_item_id)
