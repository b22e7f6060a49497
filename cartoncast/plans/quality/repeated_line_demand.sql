-- uses: screened_lines
SELECT sku, count(*) FILTER (age = 2) AS n_repeated_lines, sum(net_qty)::BIGINT AS counted_qty,
    (sum(net_qty) FILTER (age > 1))::BIGINT AS excess_qty
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY sku, line_id ORDER BY last_updated_at DESC NULLS LAST, net_qty DESC) AS age
    FROM screened_lines WHERE verdict = 'demand' AND order_date IS NOT NULL
)
GROUP BY sku
HAVING max(age) > 1
