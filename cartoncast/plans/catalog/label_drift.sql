-- uses: sku_label_refresh, sku_labels
SELECT sku,
    CASE
        WHEN kept.sku IS NULL THEN 'missing'
        WHEN kept.sku_description IS DISTINCT FROM rebuilt.sku_description
            OR kept.unit_conversion != rebuilt.unit_conversion
            OR kept.brand_category_key != rebuilt.brand_category_key THEN 'label'
        WHEN kept.last_updated_at IS DISTINCT FROM rebuilt.last_updated_at THEN 'stamp'
    END AS drift,
    kept.sku_description AS kept_description, rebuilt.sku_description AS rebuilt_description,
    kept.unit_conversion AS kept_unit_conversion, rebuilt.unit_conversion AS rebuilt_unit_conversion
FROM sku_labels AS rebuilt LEFT JOIN sku_label_refresh AS kept USING (sku)
WHERE drift IS NOT NULL
