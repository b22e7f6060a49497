-- uses: trailing_rates
SELECT sku, sales_date, net_qty_raw, is_low_stock, in_launch_window,
    if(is_low_stock AND NOT in_launch_window AND all_days_rate > net_qty_raw, all_days_rate, net_qty_raw)
        AS net_qty_unconstrained
FROM trailing_rates
