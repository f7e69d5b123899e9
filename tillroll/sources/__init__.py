"""Data sources and sinks: Parquet tables, CSV exports, databases and scratch storage."""
