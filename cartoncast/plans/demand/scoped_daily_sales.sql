-- uses: screened_lines, sku_labels
SELECT sku, order_date AS sales_date, sum(net_qty)::BIGINT AS net_qty
FROM screened_lines JOIN sku_labels USING (sku)
WHERE verdict = 'demand' AND order_date IS NOT NULL
    AND upper(brand_category_key) IN (SELECT upper(brand_category_key) FROM forecast_scope)
GROUP BY ALL
