-- uses: stocked_items
SELECT variant_sku AS sku, count(*) AS n_variants, count(available) AS n_covered,
    sum(coalesce(available, 0))::BIGINT AS level_qty,
    sum(coalesce(available, legacy_inventory_quantity, 0))::BIGINT - level_qty AS old_count_qty,
    CASE WHEN n_covered = n_variants THEN 'levels' WHEN n_covered = 0 THEN 'old_count' ELSE 'mixed' END AS stock_source,
    sum(abs(available - legacy_inventory_quantity))::BIGINT AS old_count_error
FROM stocked_items
GROUP BY variant_sku
