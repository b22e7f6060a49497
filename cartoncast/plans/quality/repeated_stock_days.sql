SELECT if(sku LIKE '90939%', '91386' || sku[6:], sku) AS sku, snapshot_date, count(*) AS n_rows,
    count(DISTINCT stock_history.sku) AS n_source_skus, min(inventory_qty) AS min_qty, max(inventory_qty) AS max_qty,
    min_qty <= 0 AND max_qty > 0 AS disagree_on_stockout
FROM stock_history
GROUP BY 1, 2
HAVING count(*) > 1
