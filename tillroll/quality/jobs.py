"""Data-quality jobs over the raw exports in a data directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cleaning.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tillroll.cleaning.jobs import (
    clean_customers,
    clean_feed,
    clean_orders,
    clean_products,
)
from tillroll.cleaning.live import valid_live_orders
from tillroll.functions.text import null_if_empty
from tillroll.operators.joins import lookup
from tillroll.quality import defects, lineage, repairs, rules
from tillroll.quality.drift import compute_drift
from tillroll.quality.duplicates import find_duplicate_groups
from tillroll.quality.heavy_keys import find_heavy_hitters
from tillroll.session import run_concurrently, status_frame
from tillroll.shop import price_orders
from tillroll.sources import files
from tillroll.sources.exports import read_raw_feed, read_raw_feeds
from tillroll.sources.scratch import output_folder
from tillroll.sources.tables import store, table_path


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that fail each validation rule, per feed."""
    feeds = read_raw_feeds(spark, data_dir)
    reports = (rules.rule_report(feed, feeds[feed.name]) for feed in FEEDS)
    return reduce(DataFrame.unionByName, reports)


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected rows to ``<feed>_quarantine`` and return their ids and rejection reasons."""
    feeds = read_raw_feeds(spark, data_dir)
    target_dir = output_folder(spark, output_dir)

    def quarantine_feed(feed: Feed) -> DataFrame:
        rejected_df = rules.rejected_rows(feed, feeds[feed.name])
        return store(
            rejected_df, files.join_path(target_dir, f"{feed.name}_quarantine")
        ).select(
            F.lit(feed.name).alias("feed"),
            null_if_empty(feed.key).alias("row_id"),
            "reasons",
        )

    tables = run_concurrently(spark, [partial(quarantine_feed, feed) for feed in FEEDS])
    return reduce(DataFrame.unionByName, tables)


def order_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw order rows by outcome: drop reason, or sale to a known or unknown customer."""
    return lineage.count_order_outcomes(read_raw_feeds(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan foreign keys in orders, with the cause and a summary of affected orders."""
    return lineage.find_missing_references(read_raw_feeds(spark, data_dir))


def repairable_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for orphan ids that differ from a valid id only in padding or case."""
    return repairs.find_repairable_ids(read_raw_feeds(spark, data_dir))


def stray_state_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid spellings that appear as separate states in reports, with suggested fixes."""
    return repairs.find_invalid_states(clean_customers(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customer and product ids occur in at least 0.5% of raw orders."""
    return find_heavy_hitters(
        read_raw_feed(spark, data_dir, ORDERS.name), ["customer_id", "product_id"]
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of customer ids that likely belong to the same person."""
    return find_duplicate_groups(clean_customers(spark, data_dir))


def sales_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column distribution drift between exported and live sales."""
    products = clean_products(spark, data_dir)
    customer_states = clean_customers(spark, data_dir).select("customer_id", "state")
    exported_sales, live_sales = (
        lookup(price_orders(orders, products), customer_states, "customer_id", "left")
        for orders in (
            clean_orders(spark, data_dir),
            valid_live_orders(spark, data_dir),
        )
    )
    return compute_drift(exported_sales, live_sales)


def inject_feed_defects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write copies of the clean tables with injected defects and return row counts per defect.

    The output has the same layout as a data directory, so any other job can run on it.
    """
    clean_dfs = {feed: clean_feed(spark, data_dir, feed) for feed in FEEDS}
    target_dir = output_folder(spark, output_dir)
    defect_builders = {
        CUSTOMERS: defects.customer_defects,
        PRODUCTS: defects.product_defects,
        ORDERS: partial(
            defects.order_defects, clean_dfs[CUSTOMERS], clean_dfs[PRODUCTS]
        ),
    }

    def inject_defects(
        feed: Feed, build_defects: Callable[[], list[defects.Defect]]
    ) -> list[tuple]:
        path = table_path(target_dir, feed.raw_table)
        row_count, defect_counts = defects.write_with_defects(
            feed, clean_dfs[feed], build_defects(), path, seed
        )
        return [
            (feed.name, name, row_count, count) for name, count in defect_counts.items()
        ]

    reports = run_concurrently(
        spark, [partial(inject_defects, *entry) for entry in defect_builders.items()]
    )
    return status_frame(
        spark,
        [row for report in reports for row in report],
        "feed string, defect string, clean_rows bigint, rows_hit bigint",
    )
