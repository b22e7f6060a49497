-- uses: trailing_means, weekly_demand
WITH entries AS (
    SELECT holdout_weeks AS contest, trailing_means.* REPLACE (
        greatest(if(forecast_value > 3 * winsor_ref_p75, 3 * winsor_ref_p75, forecast_value), 0) AS forecast_value
    )
    FROM trailing_means JOIN (SELECT DISTINCT sku, winsor_ref_p75 FROM weekly_demand) USING (sku)
    WHERE holdout_weeks >= 8
)
SELECT * RENAME (contest AS holdout_weeks) FROM $entry_winners
