"""Retail sales analytics on Apache Spark, from raw shop exports to KPIs and dashboards."""

__version__ = "0.1.0"
