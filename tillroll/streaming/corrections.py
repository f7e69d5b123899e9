"""Apply streaming order changes and incrementally update revenue by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.changes.merge import FeedTable
from tillroll.cleaning.feeds import ORDERS
from tillroll.functions.money import CENTS_TYPE, dollars
from tillroll.shop import price_orders
from tillroll.sources import files
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.totals import accumulate_totals

_CATEGORY_TOTALS_SCHEMA = f"category string, total_revenue double, cents {CENTS_TYPE}, order_count bigint, units_sold bigint"
_MEASURES = ["cents", "order_count", "units_sold"]


class CorrectedOrders:
    """Maintains the orders table and its category totals; batch n commits version n + 1 of both.

    Totals are updated incrementally, never recomputed. Each batch subtracts the contribution of
    the replaced rows and adds that of the new rows.
    """

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame) -> None:
        self.orders = FeedTable(spark, folder, ORDERS)
        path = files.join_path(folder, "category_totals")
        self._totals = VersionedTable(
            spark, path, ["category"], _CATEGORY_TOTALS_SCHEMA
        )
        self._products = products

    def load(self, clean_orders_df: DataFrame) -> None:
        """Write the initial snapshot of the orders and their totals, unless it already exists."""
        self.orders.load(clean_orders_df)
        self._book(self._entries(self.orders.read(0), sign=1), version=0)

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of possibly out-of-order changes and update the totals."""
        version = self.orders.merge(changes_df, batch_id + 1).version
        removed_df, added_df = self.orders.difference(version)
        self._book(
            self._entries(added_df, 1).unionByName(self._entries(removed_df, -1)),
            version,
        )

    def by_category(self) -> DataFrame:
        """Return the current revenue, order count and units sold for each category with sales."""
        return self._totals.read().drop("cents")

    def _entries(self, orders_df: DataFrame, sign: int) -> DataFrame:
        return price_orders(orders_df, self._products).select(
            "category",
            (F.col("cents") * sign).alias("cents"),
            F.lit(sign).alias("order_count"),
            (F.col("quantity") * sign).alias("units_sold"),
        )

    def _book(self, deltas_df: DataFrame, version: int) -> None:
        totals_df = accumulate_totals(
            self._totals, version, deltas_df, _MEASURES
        ).filter("order_count > 0")
        revenue = dollars("cents").alias("total_revenue")
        self._totals.replace(totals_df.select("category", revenue, *_MEASURES), version)
