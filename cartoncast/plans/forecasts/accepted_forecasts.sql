-- uses: vetted_deliveries
SELECT * EXCLUDE (n_copies, verdict) FROM vetted_deliveries WHERE verdict = 'accepted'
