"""Streaming tables with one row per order. Each ``add`` takes a deduplicated batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from tillroll.cleaning.feeds import ORDERS
from tillroll.functions.dates import calendar_fields
from tillroll.operators.joins import lookup
from tillroll.session import run_concurrently
from tillroll.shop import price_orders
from tillroll.sources import files
from tillroll.sources.schemas import (
    DOUBLE,
    INPUT_TABLES,
    INT,
    TEXT,
    TIMESTAMP,
    columns,
    concat_schemas,
)
from tillroll.sources.tables import MONTH_PARTITION_COLUMNS
from tillroll.streaming.micro_batches import BATCH_ID, AppendTable

_VALID_SCHEMA = concat_schemas(ORDERS.clean_schema, columns(sent_at=TIMESTAMP))
_QUARANTINE_SCHEMA = concat_schemas(
    INPUT_TABLES["live_orders"], columns(reasons=ArrayType(TEXT))
)
_SALES_SCHEMA = concat_schemas(
    ORDERS.clean_schema,
    columns(year_month=TEXT, product_name=TEXT, category=TEXT, price=DOUBLE),
    columns(
        customer_name=TEXT, state=TEXT, revenue=DOUBLE, order_year=INT, order_month=INT
    ),
)


def build_sales(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Return the valid orders that match a cleaned product, with standard sales pricing applied."""
    return price_orders(ORDERS.accepted(ORDERS.normalized(messages)), products)


class CleanOrders:
    """A table of valid orders and a quarantine table of raw invalid orders with failure reasons."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._valid = AppendTable(
            spark, files.join_path(folder, "live_orders_clean"), _VALID_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, files.join_path(folder, "live_orders_quarantine"), _QUARANTINE_SCHEMA
        )

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Validate a batch and route each order to the valid or quarantine table."""
        orders = ORDERS.beside_original(messages)
        invalid_orders = orders.filter(~ORDERS.is_valid).select(
            "original.*", "sent_at", ORDERS.broken_rules.alias("reasons")
        )
        write_tasks = [
            partial(self._valid.append, ORDERS.accepted(orders), batch_id),
            partial(self.quarantine.append, invalid_orders, batch_id),
        ]
        run_concurrently(messages.sparkSession, write_tasks)

    def read(self) -> DataFrame:
        """Read all valid orders written so far."""
        return self._valid.read().drop(BATCH_ID)


class LiveSales:
    """Sales enriched with product, customer and revenue, partitioned by order year and month."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        customers: DataFrame,
    ) -> None:
        self._table = AppendTable(
            spark,
            files.join_path(folder, "live_sales"),
            _SALES_SCHEMA,
            MONTH_PARTITION_COLUMNS,
        )
        self._products = products
        self._customers = customers

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Enrich a batch and append its sales, including those with no matching customer."""
        sales = lookup(
            build_sales(messages, self._products),
            self._customers,
            "customer_id",
            "left",
        )
        self._table.append(
            sales.select("*", *calendar_fields("year_month", *MONTH_PARTITION_COLUMNS)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Read all sales written so far."""
        return self._table.read().drop(BATCH_ID, *MONTH_PARTITION_COLUMNS)
