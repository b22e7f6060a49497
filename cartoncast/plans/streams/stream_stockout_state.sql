WITH readings AS (
    SELECT if(sku LIKE '90939%', '91386' || sku[6:], sku) AS sku, snapshot_date, min(inventory_qty) AS qty
    FROM stock_history GROUP BY 1, 2
)
SELECT sku, max(snapshot_date) AS last_reading_date, arg_max(qty, snapshot_date) AS last_qty,
    count(*) FILTER (qty <= 0) AS n_low_days, min(snapshot_date) FILTER (highest_since <= 0) AS out_since
FROM (SELECT *, max(qty) OVER (PARTITION BY sku ORDER BY snapshot_date DESC) AS highest_since FROM readings)
GROUP BY sku
