-- uses: sku_demand_totals
SELECT business_sku AS sku,
    array_to_string(list_sort(list(listing.sku) OVER listings), ' + ') AS sku_raw,
    count(*) OVER listings AS n_merged_skus,
    listing.* EXCLUDE (sku, business_sku) REPLACE (
        bool_or(is_fallback_model) OVER listings AS is_fallback_model,
        round(sum(forecast_total_qty) OVER listings, 1) AS forecast_total_qty,
        round(sum(forecast_total_unit) OVER listings, 1) AS forecast_total_unit,
        min(first_sale_date) OVER listings AS first_sale_date,
        max(sku_age_weeks) OVER listings AS sku_age_weeks,
        max(n_oos_days_total) OVER listings AS n_oos_days_total
    )
FROM (SELECT *, if(sku LIKE '%-LK', left(sku, -3), sku) AS business_sku FROM sku_demand_totals) AS listing
WINDOW listings AS (PARTITION BY business_sku)
QUALIFY row_number() OVER (PARTITION BY business_sku ORDER BY listing.forecast_total_qty DESC, listing.sku) = 1
