-- uses: naive_vintages
SELECT * FROM naive_vintages WHERE forecast_run_date = DATE '2026-03-03'
