"""The thirteen business KPIs, their headline figures and descriptive statistics."""
