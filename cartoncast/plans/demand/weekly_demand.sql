-- uses: complete_weeks, spike_ceilings
SELECT sku, week_start, net_qty_raw,
    round(cap_qty + sign(cap_qty) * 1e-9, 1) AS winsor_cap_qty,
    round(ref_p75 + sign(ref_p75) * 1e-9, 1) AS winsor_ref_p75,
    if(net_qty_unconstrained > cap_qty, cap_qty, net_qty_unconstrained) AS net_qty_unconstrained,
    low_stock_days,
    sku IN (SELECT sku FROM complete_weeks GROUP BY sku HAVING count(*) >= 4) AS has_min_history,
    sku IN (
        SELECT sku FROM complete_weeks
        WHERE net_qty_raw > 0 AND (SELECT max(week_start) FROM complete_weeks) - week_start < 63
    ) AS is_active
FROM complete_weeks JOIN spike_ceilings USING (sku)
