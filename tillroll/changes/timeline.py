"""Incrementally append sales while maintaining previous and next order revenue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.cleaning.feeds import ORDERS
from tillroll.operators.joins import lookup
from tillroll.operators.sliced_window import lead, lag, slicing_sample
from tillroll.plans.enrich import customer_timelines, neighbour_revenues
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.scratch import materialize, scratch_scope
from tillroll.sources.versioned import VersionedTable

_SALE_COLUMNS = (*ORDERS.columns, "revenue")
_CUSTOMER_DAY_KEYS = ["customer_id", "order_date"]


class SalesTimeline:
    """A versioned sales table with the revenue of the customer's previous and next sale per row.

    ``added_in`` is the table version that inserted the sale. Sales are bucketed by customer and
    day, which spreads even a hot key such as a guest account. Two index tables track the existing
    order IDs and each customer's order dates, so no batch needs a full scan of the sales.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def open_table(name: str, keys: list[str], bucket_by: str) -> VersionedTable:
            return VersionedTable(
                spark, files.join_path(folder, name), keys, bucket_by=bucket_by
            )

        self._spark = spark
        self.versions = open_table("sales_timeline", ["order_id"], "customer_day")
        self._order_ids = open_table("sales_timeline_ids", ["order_id"], "order_id")
        self._days = open_table(
            "sales_timeline_days", _CUSTOMER_DAY_KEYS, "customer_id"
        )

    def load(self, sales: DataFrame, orders: DataFrame | None = None) -> None:
        """Write the initial sales as version 0, unless the table already exists.

        If the source ``orders`` are provided, all of their IDs are indexed as already loaded.
        """
        if self.versions.has(0):
            return
        if orders is not None:
            self._order_ids.upsert(orders.select("order_id"), version=0)
        with scratch_scope(self._spark):
            df = materialize(sales.select(*_SALE_COLUMNS), "zstd")
            lag_lead_columns = neighbour_revenues()
            enriched = customer_timelines(slicing_sample(df)).with_columns(
                df, **lag_lead_columns
            )
            # Add the bucketing hash last because it does not compress.
            self.versions.upsert(
                _to_storage_schema(enriched, 0, *lag_lead_columns), version=0
            )

    def append(self, sales: DataFrame) -> DataFrame:
        """Insert sales not yet in the table and return all upserted rows with an ``is_new`` flag.

        A late-arriving order may fall between two existing ones. Only the days around each new
        sale are read and sorted, and only the new sales and their adjacent rows are written.
        """
        version = self.versions.next_version()
        tasks = [
            partial(self._catch_up, table, version)
            for table in (self._order_ids, self._days)
        ]
        run_concurrently(self._spark, tasks)

        is_new = F.col("added_in") == version
        sale = F.struct("revenue", is_new.alias("is_new"))

        def update_adjacent_revenue(target_col: str, adjacent_col: str) -> Column:
            has_changed = is_new | F.col(adjacent_col)["is_new"]
            revenue = F.when(has_changed, F.col(adjacent_col)["revenue"]).otherwise(
                F.col(target_col)
            )
            return revenue.alias(target_col)

        with scratch_scope(self._spark):
            batch = materialize(_to_storage_schema(sales, version))
            existing_ids = self._order_ids.read_matching(batch)
            new_sales = materialize(
                lookup(batch, existing_ids, "order_id", "left_anti")
            )
            adjacent_sales = self.versions.read_matching(self._days_around(new_sales))
            affected = materialize(
                new_sales.unionByName(adjacent_sales, allowMissingColumns=True)
            )
            upserts = (
                customer_timelines(slicing_sample(affected))
                .with_columns(affected, before=lag(sale), after=lead(sale))
                .filter(is_new | F.col("before.is_new") | F.col("after.is_new"))
                .select(
                    *new_sales.columns,
                    update_adjacent_revenue("prev_order_revenue", "before"),
                    update_adjacent_revenue("next_order_revenue", "after"),
                )
            )
            self.versions.upsert(upserts, version)
        return self.versions.upserted_in(version).withColumn("is_new", is_new)

    def _catch_up(self, index_table: VersionedTable, end_version: int) -> None:
        """Backfill an index table from committed sales, keeping them consistent after a crash."""
        for version in range(index_table.next_version(), end_version):
            keys = self.versions.upserted_in(version).select(*index_table.keys)
            index_table.upsert(keys.distinct(), version)

    def _days_around(self, new_sales: DataFrame) -> DataFrame:
        """Return ``customer_day`` keys for each new sale and its customer's adjacent order dates."""
        existing = self._days.read_matching(new_sales).withColumn(
            "has_new", F.lit(False)
        )
        window = (
            Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(-1, 1)
        )
        return (
            existing.unionByName(
                new_sales.select(*_CUSTOMER_DAY_KEYS, F.lit(True).alias("has_new"))
            )
            .groupBy(*_CUSTOMER_DAY_KEYS)
            .agg(F.max("has_new").alias("has_new"))
            .select(
                _hash_customer_day(), F.max("has_new").over(window).alias("is_near")
            )
            .filter("is_near")
        )


def _hash_customer_day() -> Column:
    return F.xxhash64(*_CUSTOMER_DAY_KEYS).alias("customer_day")


def _to_storage_schema(sales: DataFrame, version: int, *extra_cols: str) -> DataFrame:
    return sales.select(
        *_SALE_COLUMNS,
        F.lit(version).alias("added_in"),
        _hash_customer_day(),
        *extra_cols,
    )
