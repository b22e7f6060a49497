-- uses: vintages_by_run, weekly_demand
WITH variants AS (
    SELECT *, cap_multiple * winsor_ref_p75 AS cap
    FROM (
        SELECT *, unnest(range(1, 5)) AS cap_multiple FROM vintages_by_run WHERE as_of = DATE '2026-03-04' AND is_latest
    )
    LEFT JOIN (SELECT DISTINCT sku, winsor_ref_p75 FROM weekly_demand) USING (sku)
)
SELECT cap_multiple, model_name, count(*) AS n_rows,
    count(*) FILTER (uncapped_value > cap + 1e-6) AS n_lowered,
    count(DISTINCT sku) FILTER (uncapped_value > cap + 1e-6) AS n_skus_lowered,
    sum(greatest(uncapped_value, 0)) AS total_before,
    sum(greatest(if(uncapped_value > cap, cap, uncapped_value), 0)) AS total_after
FROM variants
GROUP BY ALL
