-- Staged order lines with their verdict and the SKU as the shop wrote it.
SELECT
    line_id, order_date, net_qty, last_updated_at,
    line.sku AS shop_sku,
    if(line.sku LIKE '90939%', '91386' || line.sku[6:], line.sku) AS sku,
    replace(product_title, 'SOUR PEACH ICE', 'TANGY PEACH ICE') AS title,
    replace(sku_variant_title, 'SOUR PEACH ICE', 'TANGY PEACH ICE') AS variant_title,
    -- The patterns are the titles, codes and customers that are not demand.
    CASE
        WHEN cancel_at IS NOT NULL THEN 'cancelled'
        WHEN regexp_matches(lower(product_title), 'excise|tax|fee|custom item|flavour menu|\brma\b|return variance')
            THEN 'service'
        WHEN line.sku LIKE '%-STH' THEN 'internal_sku'
        WHEN customer_name LIKE 'VYRNO%' THEN 'house_customer'
        WHEN line.sku IS NULL OR line.sku = 'none' THEN 'no_sku'
        WHEN coalesce(net_qty, 0) = 0 THEN 'no_qty'
        WHEN regexp_matches(lower(product_title), 'variety carton|tester tips|variety stand|marketing')
            OR regexp_matches(lower(customer_name), 'staff account|showroom hardware') THEN 'non_demand'
        WHEN product_title IS NULL OR customer_name IS NULL THEN 'unnamed'
        ELSE 'demand'
    END AS verdict
FROM order_lines AS line
