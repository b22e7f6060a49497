-- uses: screened_lines
WITH dated AS (
    SELECT *, date_trunc('week', order_date)::DATE AS week_start,
        timezone('UTC', timezone('America/Toronto', week_start + 7 + TIME '08:00')) AS run_start,
        last_updated_at >= run_start AS is_late
    FROM screened_lines WHERE verdict = 'demand' AND order_date IS NOT NULL
)
SELECT week_start, count(*) AS n_lines, sum(net_qty)::BIGINT AS total_qty, count(*) FILTER (is_late) AS n_late_lines,
    coalesce(sum(net_qty) FILTER (is_late), 0)::BIGINT AS late_qty,
    avg(epoch(last_updated_at - run_start) / 86400) FILTER (is_late) AS mean_days_late,
    late_qty / nullif(total_qty, 0) AS late_share
FROM dated
GROUP BY week_start
