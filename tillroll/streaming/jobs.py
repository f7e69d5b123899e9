"""Streaming jobs that read from a data directory.

Each job returns the state of its output table when the stream terminates. Restarted with the same
``output_dir``, it resumes with the files that have arrived since; every job needs its own output
directory. Products and customers are a snapshot of the cleaned export taken at startup.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.cleaning.feeds import ORDERS, PRODUCTS
from tillroll.cleaning.jobs import clean_customers, clean_orders, clean_products
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize, output_folder
from tillroll.streaming.corrections import CorrectedOrders
from tillroll.streaming.held import HeldOrders
from tillroll.streaming.intake import MessageArchive
from tillroll.streaming.micro_batches import (
    AVAILABLE_NOW,
    Pace,
    select_table_rows,
    read_stream,
    read_streams,
    run_stream,
)
from tillroll.streaming.orders import CleanOrders, LiveSales
from tillroll.streaming.ticker import DailyRevenue
from tillroll.streaming.totals import (
    CustomerTotals,
    DailyTrend,
    HourlyQuality,
    WeeklyTopProducts,
)


def stream_clean_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate live orders, write the valid ones and quarantine the invalid ones."""
    folder = output_folder(spark, output_dir)
    orders = CleanOrders(spark, folder)
    _stream_deduplicated_orders(spark, data_dir, folder, pace, orders.add)
    return orders.read()


def stream_enrich_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a live sales table enriched with product, customer and revenue columns."""
    folder = output_folder(spark, output_dir)
    dimension_dfs = (clean_products(spark, data_dir), clean_customers(spark, data_dir))
    products_df, customers_df = run_concurrently(
        spark, [partial(materialize, df) for df in dimension_dfs]
    )
    sales = LiveSales(spark, folder, products_df, customers_df)
    _stream_deduplicated_orders(spark, data_dir, folder, pace, sales.add)
    return sales.read()


def stream_daily_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the daily trend, attributing late-arriving orders to their original date."""
    folder = output_folder(spark, output_dir)
    trend = DailyTrend(spark, folder, _materialize_clean_products(spark, data_dir))
    _stream_deduplicated_orders(spark, data_dir, folder, pace, trend.add)
    return trend.read()


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's cumulative spend and latest order."""
    folder = output_folder(spark, output_dir)
    totals = CustomerTotals(spark, folder, _materialize_clean_products(spark, data_dir))
    _stream_deduplicated_orders(spark, data_dir, folder, pace, totals.add)
    return totals.read()


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ten best-selling products for each one-week sliding window."""
    folder = output_folder(spark, output_dir)
    top_products = WeeklyTopProducts(
        spark, folder, _materialize_clean_products(spark, data_dir)
    )
    _stream_deduplicated_orders(spark, data_dir, folder, pace, top_products.add)
    return top_products.read()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly counts of data quality issues in the live feed."""
    folder = output_folder(spark, output_dir)
    archive = MessageArchive(spark, folder)
    hourly_quality = HourlyQuality(
        spark, folder, _materialize_clean_products(spark, data_dir)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_quality.add(
            batch_df, archive.first_arrivals(batch_df, batch_id), batch_id
        )

    run_stream(
        read_stream(spark, data_dir, "live_orders", pace), write_batch, folder, pace
    )
    return hourly_quality.read()


def stream_order_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge order changes as they arrive and incrementally update revenue by category."""
    folder = output_folder(spark, output_dir)
    corrected_orders = CorrectedOrders(
        spark, folder, _materialize_clean_products(spark, data_dir)
    )
    corrected_orders.load(clean_orders(spark, data_dir))
    changes_df = read_stream(spark, data_dir, ORDERS.change_table, pace)
    run_stream(changes_df, corrected_orders.apply, folder, pace)
    return corrected_orders.by_category()


def stream_held_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Hold orders for unlisted products until ``product_changes`` adds them to the catalogue."""
    folder = output_folder(spark, output_dir)
    tables = ("live_orders", PRODUCTS.change_table)
    held_orders = HeldOrders(
        spark, folder, _materialize_clean_products(spark, data_dir)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        held_orders.add(
            *(select_table_rows(batch_df, table) for table in tables), batch_id
        )

    run_stream(read_streams(spark, data_dir, tables, pace), write_batch, folder, pace)
    return held_orders.read()


def stream_takings_ticker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily checkout revenue, grouped by the date each order was sent."""
    folder = output_folder(spark, output_dir)
    daily_revenue = DailyRevenue(
        spark, folder, _materialize_clean_products(spark, data_dir)
    )
    _stream_deduplicated_orders(spark, data_dir, folder, pace, daily_revenue.add)
    return daily_revenue.read()


def _materialize_clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cleaned product catalogue to avoid recomputing it in every micro-batch."""
    return materialize(clean_products(spark, data_dir).drop("product_name"))


def _stream_deduplicated_orders(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    pace: Pace,
    add: Callable[[DataFrame, int], None],
) -> None:
    """Stream ``live_orders`` and pass each batch's new, deduplicated messages to ``add``."""
    archive = MessageArchive(spark, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        add(archive.first_arrivals(batch_df, batch_id), batch_id)

    run_stream(
        read_stream(spark, data_dir, "live_orders", pace), write_batch, folder, pace
    )
