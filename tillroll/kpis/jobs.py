"""KPI jobs that read a raw export directory or the output directory of a pipeline run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.kpis import overview, reports
from tillroll.plans.warehouse import open_shop


def kpi_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and order count."""
    return reports.total_revenue(open_shop(spark, data_dir))


def kpi_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and order count to show trend and seasonality."""
    return reports.monthly_revenue(open_shop(spark, data_dir))


def kpi_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and distinct buyers per state."""
    return reports.revenue_by_state(open_shop(spark, data_dir))


def kpi_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and average order value per category."""
    return reports.revenue_by_category(open_shop(spark, data_dir))


def kpi_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten known customers by revenue."""
    return reports.top_customers(open_shop(spark, data_dir))


def kpi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return reports.top_products(open_shop(spark, data_dir))


def kpi_units_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories ranked by units sold."""
    return reports.units_by_category(open_shop(spark, data_dir))


def kpi_average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value."""
    return reports.average_order_value(open_shop(spark, data_dir))


def kpi_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, minimum and maximum total spend across buyers."""
    return reports.customer_spend(open_shop(spark, data_dir))


def kpi_customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered customers with no orders, for use in a welcome campaign."""
    return reports.customers_without_orders(open_shop(spark, data_dir))


def kpi_products_never_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue products with no sales, as candidates to promote or delist."""
    return reports.products_never_sold(open_shop(spark, data_dir))


def kpi_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage change in revenue between successive months with sales."""
    return reports.monthly_growth(open_shop(spark, data_dir))


def kpi_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, order count and average order value."""
    return reports.daily_trend(open_shop(spark, data_dir))


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline figures of all KPIs in a single row."""
    return overview.headlines(open_shop(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev and range of sale quantity, price, discount and revenue."""
    return overview.describe(open_shop(spark, data_dir))
