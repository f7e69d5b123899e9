"""Customer lifetime value, RFM scoring and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import to_month_index, year_month
from tillroll.functions.money import dollars, percent
from tillroll.operators.quantiles import exact_quantiles
from tillroll.shop import Shop, sales_measures, summed_measures
from tillroll.sources.scratch import materialize

LAPSED_AFTER_DAYS = 180
SCORE_LEVELS = 5


def build_lifetime_profiles(
    shop: Shop, lapsed_after_days: int = LAPSED_AFTER_DAYS
) -> DataFrame:
    """Return spend, order cadence, favourite category and status for each cleaned customer.

    Inactivity is measured up to the shop's latest sale, so it does not depend on the run date.
    """
    buyers = materialize(_aggregate_purchase_history(shop))
    days_idle = F.datediff(
        buyers.agg(F.max("last_order_date")).scalar(), "last_order_date"
    )
    status = (
        F.when(F.isnull("days_idle"), "never")
        .when(F.col("days_idle") > lapsed_after_days, "lapsed")
        .otherwise("active")
    )
    return (
        shop.customers.join(buyers, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("orders", F.lit(0)).alias("order_count"),
            dollars(F.coalesce("cents", F.lit(0))).alias("total_spend"),
            "first_order_date",
            "last_order_date",
            "longest_gap_days",
            "favourite_category",
            days_idle.alias("days_idle"),
        )
        .withColumn("status", status)
    )


def _aggregate_purchase_history(shop: Shop) -> DataFrame:
    """Aggregate sales to one row per customer ID.

    Pre-aggregating by day and category bounds the window partition size, even for the most active
    customer. Both subsequent aggregations reuse the window's shuffle.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    gap_days = F.datediff("order_date", F.lag("order_date").over(customer_window))
    category_sort_key = F.when(
        F.isnotnull("category"), F.struct(-F.col("cents"), "category")
    )
    return (
        shop.totals("customer_id", "order_date", "category")
        .withColumn("gap", gap_days)
        .groupBy("customer_id", "category")
        .agg(
            *summed_measures(),
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
            F.max(F.when(F.col("gap") > 0, F.col("gap"))).alias("gap"),
        )
        .groupBy("customer_id")
        .agg(
            *summed_measures(),
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
            F.max("gap").alias("longest_gap_days"),
            F.min(category_sort_key)["category"].alias("favourite_category"),
        )
        .drop("units")
    )


def compute_rfm_values(shop: Shop) -> DataFrame:
    """Return recency, frequency and spend per known buyer, materialized for cheap rescans."""
    totals = shop.sales.groupBy("customer_id").agg(
        *sales_measures(), F.max("order_date").alias("last_order_date")
    )
    known_customers = shop.customers.select(
        "customer_id", F.lit(True).alias("is_known")
    )
    buyers = materialize(
        totals.drop("units").join(known_customers, "customer_id", "left")
    )
    latest_day = buyers.agg(F.unix_date(F.max("last_order_date"))).first()[0]
    return buyers.filter("is_known").select(
        "customer_id",
        (F.lit(latest_day).cast("int") - F.unix_date("last_order_date")).alias(
            "recency_days"
        ),
        F.col("orders").alias("order_count"),
        dollars("cents").alias("total_spend"),
        "cents",
    )


def compute_rfm_scores(shop: Shop) -> DataFrame:
    """Score each known buyer from 1 to 5 by recency, frequency and spend quintile.

    Ties get the same score. A score is 1 plus the number of quintile boundaries the metric exceeds,
    so twelve boundary values replace three global sorts of all customers.
    """
    metrics = {
        "recency_score": -F.col("recency_days").cast("bigint"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("cents"),
    }
    buyers = compute_rfm_values(shop)
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    boundaries = exact_quantiles(
        metric_values, "score", "merit", SCORE_LEVELS
    ).collect()
    scores = dict.fromkeys(metrics, F.lit(1))
    for boundary in boundaries:
        scores[boundary.score] += (metrics[boundary.score] > boundary.merit).cast("int")
    return buyers.withColumns(scores).drop("cents")


def build_cohorts(shop: Shop) -> DataFrame:
    """Return monthly retention and revenue for known buyers, by month of first purchase."""
    return (
        shop.totals("customer_id", "month_start")
        .withColumn(
            "cohort", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .join(shop.customers, "customer_id", "left_semi")
        .groupBy("cohort", "month_start")
        .agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
        # The whole cohort is active in its first month, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
        .select(
            year_month("cohort").alias("cohort_month"),
            (to_month_index("month_start") - to_month_index("cohort")).alias(
                "months_since"
            ),
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_pct"),
            dollars("cents").alias("total_revenue"),
        )
    )
