-- uses: sku_labels
SELECT * FROM sku_labels
