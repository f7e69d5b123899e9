"""KPI reports for a shop, each returned as a DataFrame in its published sort order.

Sales are always aggregated by ID before joining a dimension. Both sides of the join then have one
row per customer or product, which avoids skew from high-volume customers and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_fields, month_name, year_month
from tillroll.functions.money import dollars, mean_dollars, rounded_growth_pct
from tillroll.shop import Shop

TOP_N = 10


def total_revenue(shop: Shop) -> DataFrame:
    """Return a single row with total revenue and order count."""
    return shop.totals().select(
        dollars("cents").alias("total_revenue"), F.col("orders").alias("total_orders")
    )


def monthly_revenue(shop: Shop) -> DataFrame:
    """Return revenue and order count for each month with sales, oldest first."""
    return label_months(shop.totals("month_start"))


def label_months(monthly_totals: DataFrame) -> DataFrame:
    """Convert totals by ``month_start`` to the output schema of :func:`monthly_revenue`."""
    return monthly_totals.select(
        year_month("month_start").alias("year_month"),
        month_name("month_start").alias("month_name"),
        dollars("cents").alias("monthly_revenue"),
        F.col("orders").alias("order_count"),
    ).orderBy("year_month")


def revenue_by_state(shop: Shop) -> DataFrame:
    """Return revenue, order count and distinct buyers per state, excluding unknown customers."""
    return (
        shop.known_buyers()
        .groupBy("state")
        .agg(
            dollars(F.sum("cents")).alias("total_revenue"),
            F.sum("orders").alias("order_count"),
            F.count("*").alias("unique_customers"),
        )
        .orderBy(F.desc("total_revenue"), "state")
    )


def revenue_by_category(shop: Shop) -> DataFrame:
    """Return revenue, order count and average order value per category, highest revenue first."""
    return (
        shop.totals("category")
        .select(
            "category",
            dollars("cents").alias("total_revenue"),
            F.col("orders").alias("order_count"),
            mean_dollars("cents", "orders").alias("avg_order_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "category")
    )


def top_customers(shop: Shop, limit: int = TOP_N) -> DataFrame:
    """Return the top known customers by revenue, breaking ties by ascending ID."""
    return (
        shop.known_buyers()
        .orderBy(F.desc("cents"), "customer_id")
        .limit(limit)
        .select(
            "customer_id",
            "customer_name",
            "state",
            dollars("cents").alias("total_revenue"),
            F.col("orders").alias("order_count"),
            mean_dollars("cents", "orders").alias("avg_order_value"),
        )
    )


def top_products(shop: Shop, limit: int = TOP_N) -> DataFrame:
    """Return the top products by revenue, breaking ties by ascending ID."""
    return (
        shop.totals("product_id")
        .join(shop.products, "product_id")
        .orderBy(F.desc("cents"), "product_id")
        .limit(limit)
        .select(
            "product_id",
            "product_name",
            "category",
            dollars("cents").alias("total_revenue"),
            F.col("units").alias("units_sold"),
            mean_dollars("cents", "orders").alias("avg_revenue_per_order"),
        )
    )


def units_by_category(shop: Shop) -> DataFrame:
    """Return units sold and revenue per category, sorted by units descending."""
    return (
        shop.totals("category")
        .select(
            "category",
            F.col("units").alias("total_units_sold"),
            dollars("cents").alias("total_revenue"),
        )
        .orderBy(F.desc("total_units_sold"), F.asc_nulls_last("category"))
    )


def average_order_value(shop: Shop) -> DataFrame:
    """Return a single row with average order value, total revenue and order count."""
    return shop.totals().select(
        mean_dollars("cents", "orders").alias("average_order_value"),
        dollars("cents").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
    )


def customer_spend(shop: Shop) -> DataFrame:
    """Return a single row with mean, min and max buyer spend, including unknown customer IDs."""
    return shop.totals("customer_id").agg(
        mean_dollars(F.sum("cents"), F.count("*")).alias("avg_customer_spend"),
        dollars(F.min("cents")).alias("min_customer_spend"),
        dollars(F.max("cents")).alias("max_customer_spend"),
    )


def customers_without_orders(shop: Shop) -> DataFrame:
    """Return registered customers with no sales, earliest registration first."""
    return (
        shop.idle_customers()
        .select("customer_id", "customer_name", "state", "registration_date")
        .orderBy("registration_date", "customer_id")
    )


def products_never_sold(shop: Shop) -> DataFrame:
    """Return catalogue products with no sales, sorted by category and name."""
    return (
        shop.products.join(shop.ordered_product_ids(), "product_id", "left_anti")
        .select("product_id", "product_name", "category", "price")
        .orderBy("category", "product_name", "product_id")
    )


def monthly_growth(shop: Shop) -> DataFrame:
    """Return each month's revenue growth over the previous month with sales, ignoring gaps."""
    # An unpartitioned window is safe here: there is at most one row per calendar month.
    prev_cents = F.lag("cents").over(Window.orderBy("month_start"))
    return (
        shop.totals("month_start")
        .withColumn("earlier_cents", prev_cents)
        .select(
            year_month("month_start").alias("year_month"),
            month_name("month_start").alias("month_name"),
            dollars("cents").alias("monthly_revenue"),
            dollars("earlier_cents").alias("prev_month_revenue"),
            rounded_growth_pct("cents", "earlier_cents").alias("growth_rate_pct"),
        )
        .orderBy("year_month")
    )


def daily_trend(shop: Shop) -> DataFrame:
    """Return revenue, order count and average order value per day with sales, oldest first."""
    return (
        shop.totals("order_date")
        .select(
            "order_date",
            *calendar_fields("order_year", "order_month", "order_day"),
            dollars("cents").alias("daily_revenue"),
            F.col("orders").alias("daily_orders"),
            mean_dollars("cents", "orders").alias("avg_daily_order_value"),
        )
        .orderBy("order_date")
    )
