"""Hold orders until their product appears in the catalogue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.changes.history import get_column_history
from tillroll.cleaning.feeds import ORDERS, PRODUCTS
from tillroll.functions.dates import utc_date
from tillroll.functions.money import dollars, order_cents
from tillroll.operators.as_of import as_of_join
from tillroll.operators.joins import lookup
from tillroll.operators.selection import first_per_key
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.schemas import INPUT_TABLES
from tillroll.sources.scratch import materialize
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.intake import MessageArchive
from tillroll.streaming.micro_batches import AppendTable

# Number of salt values per product, so a popular product's held orders do not skew one bucket.
SALT_BUCKETS = 32

_ORDER_COLUMNS = ["order_id", "product_id", "sent_at", "quantity", "discount"]
_HELD_ORDERS_SCHEMA = (
    "order_id string, product_id string, sent_at timestamp, quantity int, discount double, "
    "is_held boolean, released_at timestamp, price double, revenue double, shelf bigint"
)


class HeldOrders:
    """Tracks orders whose product was not listed when they were sent; batch n commits version n.

    Either stream may lag, so a product change can hold, release or clear the hold on orders that
    were already evaluated. Each batch evaluates its new orders and re-evaluates only those its
    changes can affect: orders for changed products that were sent or still pending at or after
    the change.
    """

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame) -> None:
        change_table = PRODUCTS.change_table
        self._intake = MessageArchive(spark, folder)
        self._log = AppendTable(
            spark,
            files.join_path(folder, f"received_{change_table}"),
            INPUT_TABLES[change_table],
        )
        path = files.join_path(folder, "held_orders")
        self._table = VersionedTable(
            spark, path, ["order_id"], _HELD_ORDERS_SCHEMA, bucket_by="shelf"
        )
        self._products = products

    def add(self, messages_df: DataFrame, changes_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of order messages and product changes; either may be empty."""
        new_messages_df, _ = run_concurrently(
            messages_df.sparkSession,
            [
                partial(self._intake.first_arrivals, messages_df, batch_id),
                partial(self._log.append, changes_df, batch_id),
            ],
        )
        orders_df = _valid(new_messages_df)
        if batch_id and not changes_df.isEmpty():
            orders_df = orders_df.unionByName(self._affected_by(changes_df, batch_id))
        evaluated_df = self._judged(materialize(orders_df))
        self._table.upsert(
            evaluated_df.withColumn(
                "shelf", _salted_product_key(F.xxhash64("order_id"))
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Read held orders; ``released_at``, ``price`` and ``revenue`` are null until release."""
        held_df = self._table.read().filter("is_held")
        return held_df.select(
            "order_id", "product_id", "sent_at", "released_at", "price", "revenue"
        )

    def _affected_by(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        first_changes_df = materialize(
            changes_df.groupBy("product_id").agg(F.min("changed_at").alias("since"))
        )
        start_date = first_changes_df.agg(F.min(utc_date("since"))).first()[0]
        salted_df = first_changes_df.withColumn(
            "number", F.explode(F.sequence(F.lit(1), F.lit(SALT_BUCKETS)))
        )
        salted_keys_df = salted_df.select(
            _salted_product_key(F.col("number")).alias("shelf")
        )
        held_df = self._table.read_matching(salted_keys_df, batch_id - 1).filter(
            "is_held"
        )
        sent_df = _valid(self._intake.sent_since(start_date, before_batch=batch_id))
        candidates_df = held_df.select(
            *_ORDER_COLUMNS, F.lit(True).alias("was_held"), "released_at"
        ).unionByName(sent_df.withColumn("released_at", F.col("sent_at")))
        is_affected = F.isnull("released_at") | (F.col("released_at") >= F.col("since"))
        affected_df = (
            lookup(candidates_df, first_changes_df, "product_id")
            .filter(is_affected)
            .select(*sent_df.columns)
        )
        return first_per_key(affected_df, ["order_id"], [F.desc("was_held")])

    def _judged(self, orders_df: DataFrame) -> DataFrame:
        """Return held orders with any release details, plus orders whose hold was cleared."""
        product_ids_df = orders_df.select("product_id").distinct()
        snapshot_df, change_log_df = (
            lookup(df, product_ids_df, "product_id", "left_semi")
            for df in (self._products, self._log.read())
        )
        price_history_df = materialize(
            get_column_history(PRODUCTS, snapshot_df, change_log_df, "price")
        )
        join_columns = ("product_id", F.col("changed_at").alias("sent_at"))
        join_as_of = partial(
            as_of_join, key="product_id", time="sent_at", row_id="order_id"
        )

        hold_status_df = price_history_df.select(
            *join_columns, F.isnull("price").alias("is_held")
        )
        held_df = (
            join_as_of(orders_df, hold_status_df)
            .fillna({"is_held": True})
            .filter("is_held OR was_held")
        )
        listings_df = price_history_df.filter(
            "price IS NOT NULL AND changed_at IS NOT NULL"
        ).select(
            *join_columns,
            F.struct(F.col("changed_at").alias("released_at"), "price").alias(
                "release"
            ),
        )
        return (
            join_as_of(held_df, listings_df, ahead=True)
            .withColumn("release", F.when(F.col("is_held"), F.col("release")))
            .select(*_ORDER_COLUMNS, "is_held", "release.*")
            .withColumn("revenue", dollars(order_cents()))
        )


def _valid(messages_df: DataFrame) -> DataFrame:
    valid_df = ORDERS.accepted(ORDERS.normalized(messages_df))
    return valid_df.select(*_ORDER_COLUMNS, F.lit(False).alias("was_held"))


def _salted_product_key(salt: Column) -> Column:
    return F.xxhash64("product_id", F.pmod(salt.cast("bigint"), F.lit(SALT_BUCKETS)))
