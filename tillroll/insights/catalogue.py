"""ABC classification of products and discount impact analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import dollars, order_cents, percent
from tillroll.operators.sliced_window import SlicedWindow, running_total
from tillroll.shop import Shop, sales_measures
from tillroll.sources.scratch import materialize

CLASS_A_PCT = 80
CLASS_B_PCT = 95


def assign_abc_classes(shop: Shop) -> DataFrame:
    """Rank all catalogue products by descending revenue and assign ABC classes.

    Class A covers the first 80% of cumulative revenue and class B up to 95%; a product that crosses
    a threshold stays in the higher class. The rest are C, or ``unsold`` if they have no sales.
    """
    product_totals = shop.sales.groupBy("product_id").agg(
        F.sum("cents").alias("cents"), F.max("order_date").alias("last_sold")
    )
    catalogue = materialize(
        shop.products.select("product_id")
        .join(product_totals, "product_id", "left")
        .fillna({"cents": 0})
    )
    ranked = (
        SlicedWindow.over(catalogue, [], [-F.col("cents"), "product_id"])
        .with_columns(
            catalogue, position=running_total(F.lit(1)), reached=running_total("cents")
        )
        .withColumn("all_cents", catalogue.agg(F.sum("cents")).scalar())
    )

    def starts_below(threshold_pct: int) -> Column:
        preceding_cents = F.col("reached") - F.col("cents")
        return preceding_cents * 100 < F.col("all_cents") * threshold_pct

    return ranked.select(
        "product_id",
        dollars("cents").alias("total_revenue"),
        "last_sold",
        "position",
        percent("reached", "all_cents").alias("cumulative_pct"),
        F.when(F.isnull("last_sold"), "unsold")
        .when(starts_below(CLASS_A_PCT), "A")
        .when(starts_below(CLASS_B_PCT), "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def aggregate_by_discount(shop: Shop) -> DataFrame:
    """Aggregate volume, list and net revenue, and discount amount by category and discount rate."""
    list_cents = F.sum(order_cents(discount=None)).alias("list_cents")
    return (
        shop.sales.groupBy("category", "discount")
        .agg(*sales_measures(), list_cents)
        .select(
            "category",
            "discount",
            F.col("orders").alias("order_count"),
            F.col("units").alias("units_sold"),
            dollars("list_cents").alias("list_revenue"),
            dollars("cents").alias("total_revenue"),
            dollars(F.col("list_cents") - F.col("cents")).alias("discount_given"),
        )
    )


def fit_discount_regression(shop: Shop) -> DataFrame:
    """Fit a least-squares regression of order quantity on discount for each category.

    The fit requires two distinct discounts, and ``r_squared`` also requires two distinct
    quantities. Both checks compare min and max rather than testing for near-zero variance.
    """
    discount_varies = F.min("discount") < F.max("discount")
    quantity_varies = F.min("quantity") < F.max("quantity")
    return shop.sales.groupBy("category").agg(
        F.count("*").alias("order_count"),
        F.when(discount_varies, F.regr_slope("quantity", "discount")).alias("slope"),
        F.when(discount_varies, F.regr_intercept("quantity", "discount")).alias(
            "intercept"
        ),
        F.when(
            discount_varies & quantity_varies, F.regr_r2("quantity", "discount")
        ).alias("r_squared"),
    )
