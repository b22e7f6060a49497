-- uses: evaluation_entries
WITH entries AS (SELECT * FROM evaluation_entries)
SELECT * EXCLUDE (contest) FROM $entry_metrics
