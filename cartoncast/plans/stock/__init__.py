"""Stock snapshots, days of cover and backfill."""
