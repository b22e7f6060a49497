"""Data quality checks and audits."""
