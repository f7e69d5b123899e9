"""Datasets for the sales dashboard: star schema, KPI cards, charts and filters."""
