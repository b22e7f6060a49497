-- uses: screened_lines, sku_labels
WITH listed AS (SELECT upper(brand_category_key) AS product_range FROM forecast_scope),
labelled AS (SELECT sku, upper(brand_category_key) AS product_range FROM sku_labels),
sold AS (SELECT * FROM screened_lines WHERE verdict = 'demand' AND order_date IS NOT NULL)
SELECT product_range AS brand_category_key,
    product_range IN (SELECT product_range FROM listed) AS in_scope,
    count(DISTINCT sku) AS n_skus,
    coalesce(sum(net_qty), 0)::BIGINT AS net_qty,
    max(order_date) AS last_order_date
FROM (SELECT product_range FROM listed UNION SELECT product_range FROM labelled)
LEFT JOIN labelled USING (product_range)
LEFT JOIN sold USING (sku)
GROUP BY product_range
