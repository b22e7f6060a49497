-- uses: vintages_by_run
SELECT * EXCLUDE (as_of, uncapped_value, is_latest) FROM vintages_by_run WHERE as_of = DATE '2026-03-04'
