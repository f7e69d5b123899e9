"""Data quality checks, row reconciliation and bad-data simulation for the raw feeds."""
