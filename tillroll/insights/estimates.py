"""Sketch-based estimates and samples for metrics that are too costly to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import year_month
from tillroll.operators.sampling import stratified_sample
from tillroll.shop import Shop

# 2^14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5_000


def estimate_unique_buyers(shop: Shop) -> DataFrame:
    """Estimate distinct buyers by state and month, per state, per month and overall.

    Each sale is added to one HyperLogLog sketch. Totals merge these sketches to avoid
    double-counting customers who buy in more than one month.
    """
    sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS)
    return (
        shop.with_customer(shop.sales, "state")
        .filter(F.isnotnull("state"))
        .groupBy("state", "month_start")
        .agg(F.count("*").alias("orders"), sketch.alias("ids"))
        .withColumn("year_month", year_month("month_start"))
        .cube("state", "year_month")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_customers"),
        )
        .filter(F.col("order_count") > 0)
    )


def estimate_revenue_percentiles(
    shop: Shop, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order value percentiles per category; each estimate is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        shop.sales.groupBy("category")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("revenue", fractions, RANK_ACCURACY).alias("values"),
        )
        .select("*", F.posexplode("values").alias("index", "approx_revenue"))
        .select(
            "category",
            F.get(F.lit(list(percentiles)), "index").alias("percentile"),
            "order_count",
            "approx_revenue",
        )
    )


def sales_extract(shop: Shop, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Return a weighted, stratified sample of sales that covers every category and year."""
    strata_cols = ["category", "order_year"]
    detail_cols = ["order_id", "order_date", "customer_id", "product_id", "revenue"]
    sales = shop.sales.select(*strata_cols, *detail_cols)
    sample = stratified_sample(sales, strata_cols, "order_id", one_in, seed)
    return sample.select(*strata_cols, "draw_no", *detail_cols, "weight")
