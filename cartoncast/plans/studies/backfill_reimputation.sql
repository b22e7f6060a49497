-- uses: weekly_demand, stock_backfill_job
WITH filled AS (SELECT * FROM stock_history UNION ALL SELECT * FROM stock_backfill_job),
rebuilt AS (WITH stock_history AS (SELECT * FROM filled) SELECT * FROM $weekly_demand)
SELECT sku,
    sum(given.low_stock_days)::BIGINT AS low_days_before, sum(rebuilt.low_stock_days)::BIGINT AS low_days_after,
    sum(given.net_qty_unconstrained) AS demand_before, sum(rebuilt.net_qty_unconstrained) AS demand_after,
    max(given.winsor_ref_p75) AS ref_p75_before, max(rebuilt.winsor_ref_p75) AS ref_p75_after
FROM weekly_demand AS given JOIN rebuilt USING (sku, week_start)
GROUP BY sku
