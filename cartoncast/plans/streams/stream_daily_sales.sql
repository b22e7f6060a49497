-- uses: screened_lines, scoped_daily_sales
SELECT * FROM scoped_daily_sales
JOIN (
    SELECT sku, order_date AS sales_date, count(*) AS n_lines FROM screened_lines WHERE verdict = 'demand' GROUP BY ALL
)
    USING (sku, sales_date)
