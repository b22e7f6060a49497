-- uses: base_demand, inventory_snapshot
WITH on_hand AS (
    SELECT regexp_replace(regexp_replace(sku, '^90939', '91386'), '-LK\z', '') AS sku,
        sum(inventory_qty)::BIGINT AS on_hand_qty
    FROM inventory_snapshot GROUP BY 1
)
SELECT sku, forecast_total_qty, on_hand_qty,
    CASE WHEN forecast_total_qty > 0 THEN 10 * on_hand_qty / forecast_total_qty END AS weeks_of_cover,
    CASE WHEN on_hand_qty IS NOT NULL THEN greatest(forecast_total_qty - on_hand_qty, 0) END AS uncovered_qty
FROM base_demand LEFT JOIN on_hand USING (sku)
