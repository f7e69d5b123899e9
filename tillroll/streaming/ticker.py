"""Checkout revenue aggregated by send date, for a live dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import CENTS_TYPE, dollars
from tillroll.sources import files
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.orders import build_sales
from tillroll.streaming.totals import accumulate_totals

_DAILY_REVENUE_SCHEMA = f"sent_day date, total_revenue double, cents {CENTS_TYPE}, order_count bigint, units_sold bigint"
_MEASURES = ["cents", "order_count", "units_sold"]


class DailyRevenue:
    """Revenue, order count and units sold per UTC send date."""

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame) -> None:
        self._table = VersionedTable(
            spark,
            files.join_path(folder, "takings"),
            ["sent_day"],
            _DAILY_REVENUE_SCHEMA,
        )
        self._products = products

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Add a deduplicated batch to the totals; late rows always count toward their send date."""
        sales = build_sales(messages, self._products).withColumns(
            {"order_count": F.lit(1), "units_sold": F.col("quantity")}
        )
        daily_totals = accumulate_totals(self._table, batch_id, sales, _MEASURES)
        revenue = dollars("cents").alias("total_revenue")
        self._table.replace(
            daily_totals.select("sent_day", revenue, *_MEASURES), batch_id
        )

    def read(self) -> DataFrame:
        """Read the current daily revenue totals."""
        return self._table.read().drop("cents")
