-- The values are the old and the new SKU prefix and flavour name of one renamed product.
SELECT * REPLACE (
    if(sku LIKE '90939%', '91386' || sku[6:], sku) AS sku,
    replace(product_title, 'SOUR PEACH ICE', 'TANGY PEACH ICE') AS product_title,
    replace(sku_variant_title, 'SOUR PEACH ICE', 'TANGY PEACH ICE') AS sku_variant_title
)
FROM order_lines
