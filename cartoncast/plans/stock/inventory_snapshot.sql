-- uses: stocked_items
SELECT DATE '2026-03-04' AS snapshot_date, variant_sku AS sku,
    any_value(product_title ORDER BY payload_id, variant_index) AS product_title,
    any_value(sku_status ORDER BY payload_id, variant_index) AS sku_status,
    sum(coalesce(available, legacy_inventory_quantity, 0))::BIGINT AS inventory_qty
FROM stocked_items
GROUP BY variant_sku
