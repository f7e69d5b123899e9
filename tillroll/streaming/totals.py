"""Incremental streaming aggregates, each stored in a versioned table.

Batch n commits version n, computed only from version n - 1 and the batch. Replaying a batch is a
no-op because its version already exists, and a late-arriving row is added to the total for its key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cleaning.feeds import ORDERS
from tillroll.functions.dates import is_one_of, utc_hour
from tillroll.functions.money import CENTS_TYPE, dollars, mean_dollars
from tillroll.kpis.reports import TOP_N
from tillroll.operators.joins import lookup
from tillroll.operators.selection import top_per_group
from tillroll.shop import sales_measures
from tillroll.sources import files
from tillroll.sources.schemas import BIGINT, TEXT, WHOLE_CENTS, columns
from tillroll.sources.scratch import materialize
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.intake import DailyLog, get_distinct_sent_days
from tillroll.streaming.micro_batches import BATCH_ID
from tillroll.streaming.orders import build_sales

WINDOW_DAYS = 7

# Each table stores exact ``cents`` alongside its published columns, for the next batch to add to.
_DAILY_TREND_SCHEMA = (
    "order_date date, daily_revenue double, daily_orders bigint, avg_daily_order_value double, "
    f"cents {CENTS_TYPE}"
)
_HOURLY_QUALITY_SCHEMA = (
    "hour_start timestamp, rows_received bigint, order_count bigint, repeated_rows bigint, "
    "invalid_orders bigint, late_orders bigint, unknown_product_orders bigint"
)
_CUSTOMER_TOTALS_SCHEMA = (
    f"customer_id string, order_count bigint, total_spend double, cents {CENTS_TYPE}, "
    "last_order_id string, last_order_date date, last_order_revenue double, "
    "prev_order_id string, prev_order_date date, prev_order_revenue double"
)
_TOP_PRODUCTS_SCHEMA = (
    "window_start date, position int, product_id string, total_revenue double, "
    f"units_sold bigint, cents {CENTS_TYPE}"
)


def accumulate_totals(
    table: VersionedTable, version: int, increments: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum the measures of ``version - 1`` and ``increments``, grouped by the table's keys."""
    column_names = [*table.keys, *measures]
    combined_df = increments.select(*column_names).unionByName(
        table.read(version - 1).select(*column_names)
    )
    sum_exprs = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures)
    return combined_df.groupBy(*table.keys).agg(*sum_exprs)


class DailyTrend:
    """Revenue, order count and average order value per order date."""

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame) -> None:
        path = files.join_path(folder, "daily_trend")
        self._table = VersionedTable(spark, path, ["order_date"], _DAILY_TREND_SCHEMA)
        self._products = products

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Add a deduplicated batch to the daily totals."""
        sales = build_sales(messages, self._products).withColumn(
            "daily_orders", F.lit(1)
        )
        daily_totals = accumulate_totals(
            self._table, batch_id, sales, ["cents", "daily_orders"]
        ).select(
            "order_date",
            dollars("cents").alias("daily_revenue"),
            "daily_orders",
            mean_dollars("cents", "daily_orders").alias("avg_daily_order_value"),
            "cents",
        )
        self._table.replace(daily_totals, batch_id)

    def read(self) -> DataFrame:
        """Read the current daily trend."""
        return self._table.read().drop("cents")


class HourlyQuality:
    """Counts of duplicate rows and invalid, late and unknown-product orders per UTC send hour."""

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame) -> None:
        path = files.join_path(folder, "hourly_quality")
        self._table = VersionedTable(
            spark, path, ["hour_start"], _HOURLY_QUALITY_SCHEMA
        )
        self._known_products = products.select(
            "product_id", F.lit(True).alias("is_known")
        )

    def add(
        self, raw_messages: DataFrame, deduped_messages: DataFrame, batch_id: int
    ) -> None:
        """Update the metrics, counting all received rows but checking only deduplicated ones."""
        is_valid = F.col("is_valid")
        is_late = F.col("order_date").try_cast("date") < F.col("sent_day")
        quality_checks = {
            "invalid_orders": ~is_valid,
            "late_orders": is_valid & is_late,
            "unknown_product_orders": is_valid & F.isnull("is_known"),
        }
        orders = (
            lookup(
                ORDERS.normalized(deduped_messages),
                self._known_products,
                "product_id",
                "left",
            )
            .withColumn("is_valid", ORDERS.is_valid)
            .withColumns(
                {
                    name: condition.cast("int")
                    for name, condition in quality_checks.items()
                }
            )
            .select("sent_at", F.lit(1).alias("order_count"), *quality_checks)
        )
        increments = orders.unionByName(
            raw_messages.select("sent_at", F.lit(1).alias("rows_received")),
            allowMissingColumns=True,
        ).withColumn("hour_start", utc_hour("sent_at"))
        count_columns = ["rows_received", "order_count"]
        duplicate_count = (F.col("rows_received") - F.col("order_count")).alias(
            "repeated_rows"
        )
        hourly_totals = accumulate_totals(
            self._table, batch_id, increments, [*count_columns, *quality_checks]
        )
        self._table.replace(
            hourly_totals.select(
                "hour_start", *count_columns, duplicate_count, *quality_checks
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Read the current hourly data quality metrics."""
        return self._table.read()


class CustomerTotals:
    """Order count, spend and two latest sales per customer. A batch upserts only its customers."""

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame) -> None:
        path = files.join_path(folder, "customer_totals")
        key = "customer_id"
        self._table = VersionedTable(
            spark, path, [key], _CUSTOMER_TOTALS_SCHEMA, bucket_by=key
        )
        self._products = products

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Add a deduplicated batch to the totals. Late sales rank by order date, not arrival time."""
        sales = build_sales(messages, self._products).select(
            "customer_id",
            "order_id",
            "order_date",
            "revenue",
            "cents",
            F.lit(1).alias("orders"),
        )
        sales = materialize(sales)
        sales = sales.unionByName(
            self._as_sales(self._table.read_matching(sales, batch_id - 1))
        )

        totals = sales.groupBy("customer_id").agg(
            F.sum("orders").alias("order_count"),
            dollars(F.sum("cents")).alias("total_spend"),
            F.sum("cents").alias("cents"),
        )
        latest_first = [F.desc("order_date"), F.desc("order_id")]
        latest_by_customer = top_per_group(
            sales, ["customer_id"], latest_first, 2
        ).groupBy("customer_id")
        latest_sales = latest_by_customer.agg(
            *self._sale_at(1, "last"), *self._sale_at(2, "prev")
        )
        self._table.upsert(totals.join(latest_sales, "customer_id"), batch_id)

    def read(self) -> DataFrame:
        """Read the current customer totals."""
        return self._table.read().drop("cents", "prev_order_id", "prev_order_date")

    @staticmethod
    def _sale_at(position: int, prefix: str) -> list[Column]:
        column_mapping = {
            "order_id": "order_id",
            "order_date": "order_date",
            "revenue": "order_revenue",
        }
        return [
            F.max(F.when(F.col("position") == position, F.col(source))).alias(
                f"{prefix}_{target}"
            )
            for source, target in column_mapping.items()
        ]

    @staticmethod
    def _as_sales(stored_totals: DataFrame) -> DataFrame:
        """Unpivot each stored row into its two latest sales, with all totals on the most recent."""

        def build_sale_struct(
            prefix: str, cents: Column, order_count: Column
        ) -> Column:
            return F.struct(
                F.col(f"{prefix}_order_id").alias("order_id"),
                F.col(f"{prefix}_order_date").alias("order_date"),
                F.col(f"{prefix}_order_revenue").alias("revenue"),
                cents.alias("cents"),
                order_count.alias("orders"),
            )

        last_sale = build_sale_struct("last", F.col("cents"), F.col("order_count"))
        sales_array = F.array(last_sale, build_sale_struct("prev", F.lit(0), F.lit(0)))
        return stored_totals.select("customer_id", F.inline(sales_array)).filter(
            F.isnotnull("order_id")
        )


class WeeklyTopProducts:
    """Top products by revenue in each seven-day sliding window over the UTC send date."""

    def __init__(
        self, spark: SparkSession, folder: str, products: DataFrame, limit: int = TOP_N
    ) -> None:
        self._product_days = DailyLog(
            spark,
            files.join_path(folder, "product_days"),
            columns(product_id=TEXT, cents=WHOLE_CENTS, units=BIGINT),
        )
        self._table = VersionedTable(
            spark,
            files.join_path(folder, "weekly_leaders"),
            ["window_start", "position"],
            _TOP_PRODUCTS_SCHEMA,
        )
        self._products = products
        self._limit = limit

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Update the rankings with a deduplicated batch.

        Totals never decrease, so a window's new top products must come from its previous top
        products or from this batch. No other product needs to be re-aggregated.
        """
        sales = build_sales(messages, self._products)
        self._product_days.append(
            sales.groupBy("sent_day", "product_id").agg(*sales_measures()), batch_id
        )
        candidates = self._window_totals(messages, batch_id)
        if batch_id:
            candidates = (
                candidates.unionByName(
                    self._table.read(batch_id - 1).select(*candidates.columns)
                )
                .groupBy("window_start", "product_id")
                .agg(
                    F.max("cents").alias("cents"),
                    F.max("units_sold").alias("units_sold"),
                )
            )
        sort_order = [F.desc("cents"), "product_id"]
        top_products = top_per_group(
            candidates, ["window_start"], sort_order, self._limit
        ).select(
            "window_start",
            "position",
            "product_id",
            dollars("cents").alias("total_revenue"),
            "units_sold",
            "cents",
        )
        self._table.replace(top_products, batch_id)

    def read(self) -> DataFrame:
        """Read the current top products for all windows."""
        return self._table.read().drop("cents")

    def _window_totals(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Compute running totals for the batch's products in the windows the batch affects."""
        offsets = [timedelta(days=days) for days in range(WINDOW_DAYS)]
        window_starts = {
            day - offset
            for day in get_distinct_sent_days(messages)
            for offset in offsets
        }
        daily_sales = self._product_days.read(
            start + offset for start in window_starts for offset in offsets
        )
        if batch_id:
            batch_product_ids = (
                daily_sales.filter(F.col(BATCH_ID) == batch_id)
                .select("product_id")
                .distinct()
            )
            daily_sales = daily_sales.join(batch_product_ids, "product_id", "left_semi")
        window_starts_expr = F.sequence(
            F.date_sub("sent_day", WINDOW_DAYS - 1), "sent_day"
        )
        return (
            daily_sales.withColumn("window_start", F.explode(window_starts_expr))
            .filter(is_one_of("window_start", sorted(window_starts)))
            .groupBy("window_start", "product_id")
            .agg(F.sum("cents").alias("cents"), F.sum("units").alias("units_sold"))
        )
