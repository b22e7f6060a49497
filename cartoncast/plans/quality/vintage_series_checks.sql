WITH series AS (
    SELECT model_name, forecast_run_date, sku, list(forecast_week_start) AS weeks,
        list(DISTINCT forecast_week_start) FILTER (isodow(forecast_week_start) = 1) AS mondays,
        map_values(histogram(forecast_week_start)) AS copies
    FROM forecast_vintages
    WHERE sku IS NOT NULL AND forecast_week_start IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT model_name, forecast_run_date, sku, len(weeks) AS n_rows,
        len([w FOR w IN weeks IF isodow(w) != 1]) AS n_not_monday,
        len([n FOR n IN copies IF n > 1]) AS n_repeated_weeks,
        coalesce(len(generate_series(list_min(mondays), list_max(mondays), INTERVAL 7 DAY)) - len(mondays), 0)
            AS n_missing_weeks
    FROM series
)
SELECT * FROM counted WHERE n_not_monday > 0 OR n_repeated_weeks > 0 OR n_missing_weeks > 0
