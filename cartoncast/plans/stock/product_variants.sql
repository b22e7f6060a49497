WITH products AS (SELECT payload_id, try_cast(body AS JSON) AS product FROM product_payloads),
listed AS (
    SELECT *, json_extract(product, '$.variants[*]') AS variants FROM products
    WHERE json_type(product, '$.variants') = 'ARRAY' AND list_has_all(
        ['BIGINT', 'UBIGINT', 'NULL'],
        json_type(product, '$.variants[*].id') || json_type(product, '$.variants[*].inventory_item_id')
            || json_type(product, '$.variants[*].inventory_quantity')
    )
)
SELECT payload_id, variant_index, product ->> 'title' AS product_title, product ->> 'status' AS sku_status,
    item ->> 'sku' AS variant_sku, try_cast(item ->> 'id' AS BIGINT) AS variant_id,
    try_cast(item ->> 'inventory_item_id' AS BIGINT) AS inventory_item_id,
    try_cast(item ->> 'inventory_quantity' AS BIGINT) AS legacy_inventory_quantity
FROM (SELECT *, unnest(variants) AS item, unnest(range(len(variants))) AS variant_index FROM listed)
