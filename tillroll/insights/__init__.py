"""Analyses that follow up on the KPIs: customer value, the catalogue, baskets and estimates."""
