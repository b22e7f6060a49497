-- uses: screened_lines, scoped_daily_sales
WITH spans AS (
    SELECT sku, min(sales_date) AS first_day, max(max(sales_date)) OVER () AS last_day
    FROM scoped_daily_sales GROUP BY sku
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
    CASE
        WHEN verdict != 'demand' THEN verdict
        WHEN order_date IS NULL THEN 'no_date'
        WHEN first_day IS NULL THEN 'out_of_scope'
        WHEN date_trunc('week', order_date)::DATE BETWEEN first_day AND last_day - 6 THEN 'in_weekly'
        ELSE 'partial_week'
    END AS outcome,
    count(*) AS n_lines, coalesce(sum(net_qty), 0)::BIGINT AS net_qty
FROM screened_lines LEFT JOIN spans USING (sku)
GROUP BY 1, 2
