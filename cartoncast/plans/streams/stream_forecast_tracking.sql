-- uses: screened_lines, accepted_forecasts
WITH freshest AS (
    SELECT DISTINCT ON (model_name, sku, week_start) *, forecast_week_start AS week_start
    FROM accepted_forecasts
    ORDER BY model_name, sku, week_start, train_end_week DESC, forecast_run_date DESC
),
sales AS (
    SELECT sku, date_trunc('week', order_date)::DATE AS week_start, sum(net_qty)::BIGINT AS sold_qty
    FROM screened_lines WHERE verdict = 'demand' GROUP BY ALL
)
SELECT model_name, sku, week_start, sold_qty, forecast_value, upper_bound, sold_qty > upper_bound AS above_band
FROM freshest JOIN sales USING (sku, week_start)
