-- uses: daily_demand, weekly_demand
WITH from_days AS (
    SELECT sku, min(sales_date) AS first_sale_date, max(sales_date) FILTER (net_qty_raw > 0) AS last_sale_date,
        count(*) FILTER (is_low_stock) AS n_oos_days_total
    FROM daily_demand GROUP BY sku
),
from_weeks AS (SELECT sku, count(*) AS n_weeks, bool_or(is_active) AS is_active FROM weekly_demand GROUP BY sku)
SELECT from_days.*, coalesce(n_weeks, 0) AS n_complete_weeks,
    CASE
        WHEN n_complete_weeks < 4 THEN 'bootstrap'
        WHEN NOT is_active THEN 'inactive'
        WHEN n_complete_weeks < 20 THEN 'fallback'
        ELSE 'evaluable'
    END AS stage
FROM from_days LEFT JOIN from_weeks USING (sku)
