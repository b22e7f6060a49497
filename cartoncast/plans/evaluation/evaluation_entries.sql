-- The forecasts that the evaluation run scores.
-- uses: vintages_by_run
SELECT as_of AS contest, * FROM vintages_by_run WHERE as_of = DATE '2026-03-03' AND is_latest
