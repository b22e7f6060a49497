-- uses: reference_weeks
SELECT sku, len(quantities) AS n_reference_weeks,
    nullif(quantities[ceil(0.75 * len(quantities))::BIGINT], 0) AS ref_p75,
    3 * ref_p75 AS cap_qty
FROM reference_weeks
