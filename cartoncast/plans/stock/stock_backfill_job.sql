-- uses: legacy_log_rows
SELECT snapshot_date, sku, any_value(sku_status ORDER BY line_no) AS sku_status,
    round_even(min(inventory_qty), 0)::BIGINT AS inventory_qty,
    NULL::DOUBLE AS avg_daily_sales_14d, min(stock_in_days) AS stock_in_days
FROM legacy_log_rows
WHERE is_valid AND snapshot_date NOT IN (SELECT snapshot_date FROM stock_history)
GROUP BY snapshot_date, sku
