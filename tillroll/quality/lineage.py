"""Reconcile raw orders with reported sales and check referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feed
from tillroll.operators.joins import lookup
from tillroll.sources.exports import RawFeeds

_DIMENSIONS = {"customer": CUSTOMERS, "product": PRODUCTS}


def count_order_outcomes(feeds: RawFeeds) -> DataFrame:
    """Count raw order rows by first matching outcome; the counts sum to the feed's row count."""
    rules = ORDERS.rules
    failure_conditions = {
        "bad_quantity": rules["bad_quantity"],
        "bad_discount": rules["bad_discount"],
        "bad_date": rules["bad_date"],
        "missing_reference": rules["missing_customer"] | rules["missing_product"],
    }
    lookup_outcomes = {
        "product_absent": F.isnull("product_is_valid"),
        "product_rejected": ~F.col("product_is_valid"),
        "sold_unknown_customer": ~F.col("customer_is_valid").eqNullSafe(True),
        "sold_known_customer": F.lit(True),
    }
    orders = (
        ORDERS.normalized(feeds[ORDERS.name])
        .groupBy(*ORDERS.columns)
        .count()
        .groupBy(F.xxhash64("order_id"), "order_id")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("variants"),
            F.min(ORDERS.precedence).alias("winner"),
        )
        .select(F.isnotnull("order_id").alias("has_id"), "rows", "variants", "winner.*")
        .withColumn("fault", _first_matching_label(failure_conditions))
    )
    for feed, flag_column in (
        (PRODUCTS, "product_is_valid"),
        (CUSTOMERS, "customer_is_valid"),
    ):
        orders = lookup(
            orders, _flag_valid_ids(feed, feeds, flag_column), feed.key, "left"
        )

    has_id = F.col("has_id")
    outcome = F.when(
        has_id, F.coalesce("fault", _first_matching_label(lookup_outcomes))
    )
    counts = {
        "missing_id": F.sum(F.when(~has_id, F.col("rows"))),
        "exact_repeat": F.sum(F.when(has_id, F.col("rows") - F.col("variants"))),
        "conflicting_repeat": F.sum(F.when(has_id, F.col("variants") - 1)),
        **{
            name: F.count_if(F.col("fate") == name)
            for name in (*failure_conditions, *lookup_outcomes)
        },
    }
    outcome_structs = [
        F.struct(
            F.lit(name).alias("outcome"),
            F.lit(outcome_no).alias("outcome_no"),
            F.coalesce(count, F.lit(0)).alias("row_count"),
        )
        for outcome_no, (name, count) in enumerate(counts.items(), start=1)
    ]
    totals = orders.withColumn("fate", outcome).agg(
        F.array(*outcome_structs).alias("entries")
    )
    return totals.select(F.inline("entries"))


def find_missing_references(feeds: RawFeeds) -> DataFrame:
    """Return customer and product ids in clean orders that are missing from the clean dimensions.

    The ``cause`` is ``rejected`` if cleaning dropped the id, ``absent`` if it was never exported.
    """
    references = [
        F.struct(F.lit(name).alias("dimension"), F.col(feed.key).alias("missing_id"))
        for name, feed in _DIMENSIONS.items()
    ]
    referenced_df = (
        ORDERS.clean(feeds[ORDERS.name])
        .select(F.inline(F.array(*references)), "quantity", "order_date")
        .groupBy("dimension", "missing_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    exported_df = exported_ids(feeds).withColumnRenamed("id", "missing_id")
    return (
        lookup(referenced_df, exported_df, ["dimension", "missing_id"], "left")
        .filter(~F.col("is_valid").eqNullSafe(True))
        .select(
            "dimension",
            "missing_id",
            F.when(F.isnull("is_valid"), "absent").otherwise("rejected").alias("cause"),
            *referenced_df.columns[2:],
        )
    )


def exported_ids(feeds: RawFeeds) -> DataFrame:
    """Return ``(dimension, id, is_valid)`` for every exported customer and product id."""
    customers, products = (
        _flag_valid_ids(feed, feeds, "is_valid").select(
            F.lit(name).alias("dimension"), F.col(feed.key).alias("id"), "is_valid"
        )
        for name, feed in _DIMENSIONS.items()
    )
    return customers.unionByName(products)


def _first_matching_label(conditions: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def _flag_valid_ids(feed: Feed, feeds: RawFeeds, flag_column: str) -> DataFrame:
    """Return each exported id in a feed with a flag for whether it passes validation."""
    return feed.candidates(feeds[feed.name]).select(
        feed.key, feed.is_valid.alias(flag_column)
    )
