"""Sales breakdowns by category, state and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import dollars, percent, integer_divide
from tillroll.kpis.reports import TOP_N
from tillroll.shop import Shop

BIN_WIDTH = 5


def category_shares(shop: Shop) -> DataFrame:
    """Return each category's revenue share per year and across all years (null ``order_year``)."""
    period_total = F.sum("cents").over(Window.partitionBy("order_year"))
    return (
        shop.totals("order_year", "category")
        .groupingSets(
            [["order_year", "category"], ["category"]], "order_year", "category"
        )
        .agg(F.sum("cents").alias("cents"))
        .select(
            "order_year",
            "category",
            dollars("cents").alias("total_revenue"),
            percent("cents", period_total).alias("share_pct"),
        )
    )


def order_count_bins(shop: Shop, width: int = BIN_WIDTH) -> DataFrame:
    """Return a histogram of order counts per customer ID with sales, using the given bin width."""
    return bin_buyers_by_order_count(shop.totals("customer_id"), width)


def bin_buyers_by_order_count(
    buyer_totals: DataFrame, width: int, *group_keys: str
) -> DataFrame:
    """Bin per-buyer totals by order count, producing one histogram per group."""
    min_orders = integer_divide(F.col("orders") - 1, width) * width + 1
    bounds = min_orders.alias("min_orders"), (min_orders + (width - 1)).alias(
        "max_orders"
    )
    return buyer_totals.groupBy(*group_keys, *bounds).agg(
        F.count("*").alias("customer_count"), F.sum("orders").alias("order_count")
    )


def customers_per_state(shop: Shop) -> DataFrame:
    """Return registered customers, buyers and revenue by state, including states without sales."""
    return (
        shop.customers.join(shop.totals("customer_id"), "customer_id", "left")
        .groupBy("state")
        .agg(
            F.count("*").alias("customer_count"),
            F.count("orders").alias("buying_customers"),
            dollars(F.coalesce(F.sum("cents"), F.lit(0))).alias("total_revenue"),
        )
    )


def largest_orders(shop: Shop, limit: int = TOP_N) -> DataFrame:
    """Return the top ``limit`` sales by revenue in each category, including ties.

    Spark pushes the rank limit down to each task, so only each task's top rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc("cents")))
    ranked = shop.sales.withColumn("rank_in_category", rank)
    top_orders = ranked.filter(F.col("rank_in_category") <= limit)
    return shop.with_customer(top_orders, "customer_name").select(
        "order_id",
        "category",
        F.col("rank_in_category").cast("int"),
        "revenue",
        "order_date",
        "product_name",
        "customer_id",
        "customer_name",
    )
