SELECT if(sku LIKE '90939%', '91386' || sku[6:], sku) AS sku, snapshot_date AS inventory_date,
    min(inventory_qty) AS inv_in_day, min(stock_in_days) AS stock_in_days
FROM stock_history
WHERE inventory_qty <= 0
GROUP BY ALL
