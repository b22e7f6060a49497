WITH renamed AS (
    SELECT * REPLACE (if(sku LIKE '90939%', '91386' || sku[6:], sku) AS sku),
        -- Not part of a brand's name: a listing prefix, bracketed notes and stray closing brackets.
        regexp_replace(brand, '^LK|\([^)]*\)|\[[^\]]*\]|\)', '', 'g') AS bare_brand
    FROM product_categories
)
SELECT sku, brand, category_formatted,
    coalesce(upper(trim(bare_brand, E' \t\n\r\f')) || '_' || category_formatted, 'unknown') AS brand_category_key
FROM renamed
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY brand NULLS FIRST, category_formatted NULLS FIRST) = 1
