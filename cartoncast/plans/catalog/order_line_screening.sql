-- uses: screened_lines
SELECT line_id, shop_sku AS sku, verdict FROM screened_lines
