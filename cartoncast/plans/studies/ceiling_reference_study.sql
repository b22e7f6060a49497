-- uses: complete_weeks, reference_weeks
WITH sizes AS (
    SELECT sku, ntile(4) OVER (ORDER BY sum(net_qty_raw) DESC, sku) AS size_quartile FROM complete_weeks GROUP BY sku
),
caps AS (
    SELECT sku, reference_kind, 3 * nullif(quantities[ceil(fraction * len(quantities))::BIGINT], 0) AS cap
    FROM (
        SELECT *, unnest(['median', 'p75', 'max']) AS reference_kind, unnest([0.5, 0.75, 1]) AS fraction
        FROM reference_weeks
    )
)
SELECT reference_kind, size_quartile, count(DISTINCT sku) AS n_skus,
    count(DISTINCT sku) FILTER (cap IS NULL) AS n_without_ceiling,
    sum(net_qty_unconstrained) AS total_qty,
    coalesce(sum(net_qty_unconstrained - cap) FILTER (net_qty_unconstrained > cap), 0) AS removed_qty,
    removed_qty / nullif(total_qty, 0) AS removed_share
FROM complete_weeks JOIN sizes USING (sku) JOIN caps USING (sku)
GROUP BY 1, 2
