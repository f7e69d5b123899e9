"""Jobs that apply change logs and new orders from a data directory to stored tables.

The first run writes the cleaned export to ``output_dir``. Later runs are incremental and
idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.changes.history import (
    price_orders_as_of,
    aggregate_state_revenue_as_of,
    build_scd2_history,
)
from tillroll.changes.merge import FeedTable
from tillroll.changes.monthly import MonthlySales
from tillroll.changes.timeline import SalesTimeline
from tillroll.cleaning.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feed
from tillroll.cleaning.jobs import (
    clean_customers,
    clean_feed,
    clean_orders,
    clean_products,
)
from tillroll.cleaning.live import valid_live_orders
from tillroll.functions.dates import year_month
from tillroll.operators.gather import rebalance_by_keys
from tillroll.shop import price_orders
from tillroll.sources import files
from tillroll.sources.scratch import materialize, output_folder, scratch_scope
from tillroll.sources.tables import read_input, store

MONTH_END_CUTOFFS = (datetime(2025, 2, 1, tzinfo=UTC), datetime(2025, 3, 1, tzinfo=UTC))


class ClosedPeriodError(RuntimeError):
    """Raised when a closed period's immutable version no longer matches the change log."""


def merge_order_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections, late entries and cancellations, and return the updated orders."""
    return _merge_feed_changes(spark, data_dir, output_dir, ORDERS)


def merge_customer_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge sign-ups, address changes and account closures, and return the updated customers."""
    return _merge_feed_changes(spark, data_dir, output_dir, CUSTOMERS)


def merge_product_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge launches, price changes and delistings, and return the updated products."""
    return _merge_feed_changes(spark, data_dir, output_dir, PRODUCTS)


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer."""
    return _write_history(spark, data_dir, output_dir, CUSTOMERS)


def product_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each product's name, category and price."""
    return _write_history(spark, data_dir, output_dir, PRODUCTS)


def orders_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = MONTH_END_CUTOFFS,
) -> DataFrame:
    """Commit the order changes period by period and return monthly metrics for each version.

    ``cutoffs`` must be ascending. Version 0 is the export, version n includes the changes before
    the n-th cutoff, and the last version includes all changes. A rerun against the same directory
    also merges new changes at or after the last cutoff. Earlier periods are closed:
    :class:`ClosedPeriodError` is raised if their changes differ from those already committed.
    """
    table = _load_feed_table(spark, data_dir, output_dir, ORDERS)
    change_log = read_input(spark, data_dir, ORDERS.change_table)
    period = sum(
        ((F.col("changed_at") >= cutoff).cast("int") for cutoff in cutoffs), F.lit(1)
    )
    digests = _compute_period_digests(change_log, period)
    open_period = len(cutoffs) + 1
    for version in range(1, open_period):
        if not table.versions.has(version):
            table.merge(
                change_log.filter(period == version), version, digests.get(version)
            )
        elif table.versions.source_of(version) != digests.get(version):
            raise ClosedPeriodError(f"version {version} was stored from other changes")
    latest_version = table.versions.next_version() - 1
    if latest_version < open_period or table.versions.source_of(
        latest_version
    ) != digests.get(open_period):
        open_period_changes = change_log.filter(period == open_period)
        latest_version = table.merge(
            open_period_changes, source=digests.get(open_period)
        ).version

    versions = [*range(open_period), latest_version]
    return _aggregate_monthly_metrics(table.read_versions(versions), versions)


def refresh_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored monthly sales and return each month's totals before and after."""
    products = materialize(
        clean_products(spark, data_dir).select("product_id", "price")
    )
    monthly_sales = MonthlySales(spark, output_folder(spark, output_dir))
    monthly_sales.load(clean_orders(spark, data_dir), products)
    previous_version = monthly_sales.totals.next_version() - 1
    monthly_sales.refresh(read_input(spark, data_dir, ORDERS.change_table), products)
    return monthly_sales.restatement(since=previous_version)


def append_new_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append ``live_orders`` to the stored sales as one batch and return the affected rows.

    Orders already in the export are skipped, even if they produced no sales row. The exported
    orders are only read on the first run against an output directory.
    """
    products = materialize(
        clean_products(spark, data_dir).select("product_id", "price")
    )
    timeline = SalesTimeline(spark, output_folder(spark, output_dir))
    if not timeline.versions.has(0):
        with scratch_scope(spark):
            orders = materialize(clean_orders(spark, data_dir))
            timeline.load(price_orders(orders, products), orders)
    affected_df = timeline.append(
        price_orders(valid_live_orders(spark, data_dir), products)
    )
    return affected_df.select(
        "order_id",
        "customer_id",
        "order_date",
        "revenue",
        "prev_order_revenue",
        "next_order_revenue",
        "is_new",
    )


def price_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live order's revenue at the price as of ``sent_at`` and at the exported price."""
    return price_orders_as_of(
        valid_live_orders(spark, data_dir),
        clean_products(spark, data_dir),
        read_input(spark, data_dir, PRODUCTS.change_table),
    )


def revenue_by_state_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live revenue by the customer's state at order time and their exported state."""
    return aggregate_state_revenue_as_of(
        price_orders(
            valid_live_orders(spark, data_dir), clean_products(spark, data_dir)
        ),
        clean_customers(spark, data_dir),
        read_input(spark, data_dir, CUSTOMERS.change_table),
    )


def _aggregate_monthly_metrics(orders: DataFrame, versions: Sequence[int]) -> DataFrame:
    """Aggregate orders, units and distinct customers by month and index in ``versions``.

    Most orders appear in every version, so all versions share one group per customer and month.
    """

    def build_version_metrics(index: int, version: int) -> Column:
        in_version = F.col("version") == version
        return F.struct(
            F.lit(index).alias("version_no"),
            F.count_if(in_version).alias("orders"),
            F.sum(F.when(in_version, F.col("quantity"))).alias("units"),
        )

    month = F.trunc("order_date", "month").alias("month_start")
    return (
        rebalance_by_keys(
            orders.select("customer_id", month, "quantity", "version"), "customer_id"
        )
        .groupBy("customer_id", "month_start")
        .agg(
            F.array(
                *(build_version_metrics(*pair) for pair in enumerate(versions))
            ).alias("figures")
        )
        .select("customer_id", "month_start", F.inline("figures"))
        .filter(F.col("orders") > 0)
        .groupBy("version_no", "month_start")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("units").alias("units"),
            F.count("customer_id").alias("customer_count"),
        )
        .withColumn("month_start", year_month("month_start"))
        .withColumnRenamed("month_start", "year_month")
    )


def _compute_period_digests(change_log: DataFrame, period: Column) -> dict[int, str]:
    """Compute a digest for each period with changes, ignoring row order and duplicates."""
    change_hashes = change_log.select(
        period.alias("period"), F.xxhash64("*").alias("hash")
    ).distinct()
    digest = F.concat_ws("-", F.count("*"), F.hex(F.bit_xor("hash")))
    return dict(change_hashes.groupBy("period").agg(digest).collect())


def _load_feed_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> FeedTable:
    table = FeedTable(spark, output_folder(spark, output_dir), feed)
    table.load(clean_feed(spark, data_dir, feed))
    return table


def _merge_feed_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    table = _load_feed_table(spark, data_dir, output_dir, feed)
    return table.read(
        table.merge(read_input(spark, data_dir, feed.change_table)).version
    )


def _write_history(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    change_log = read_input(spark, data_dir, feed.change_table)
    history_df = build_scd2_history(feed, clean_feed(spark, data_dir, feed), change_log)
    return store(
        history_df,
        files.join_path(output_folder(spark, output_dir), f"{feed.name}_history"),
    )
