-- uses: evaluation_entries, sku_labels
WITH entries AS (SELECT * FROM evaluation_entries)
SELECT sku, sku_description, winners.* EXCLUDE (contest, sku)
FROM $entry_winners AS winners LEFT JOIN sku_labels USING (sku)
