-- uses: screened_lines, staged_product_categories
WITH latest AS (
    SELECT *, trim(variant_title, E' \t\n\r\f') AS bare_variant
    FROM screened_lines
    WHERE verdict IN ('non_demand', 'unnamed', 'demand')
    QUALIFY row_number() OVER (
        PARTITION BY sku
        ORDER BY order_date DESC NULLS LAST, last_updated_at DESC NULLS LAST, title NULLS LAST, variant_title NULLS LAST
    ) = 1
)
SELECT sku,
    upper(trim(title, E' \t\n\r\f') || if(bare_variant != '', '_' || bare_variant, '')) AS sku_description,
    coalesce(try_cast(regexp_extract(title, '(?i)\(\s*([0-9]+)\s*PCS?/C', 1) AS BIGINT), 1) AS unit_conversion,
    coalesce(brand_category_key, 'unknown') AS brand_category_key,
    last_updated_at
FROM latest LEFT JOIN staged_product_categories USING (sku)
