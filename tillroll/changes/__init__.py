"""Incremental table updates from change logs and new batches."""
