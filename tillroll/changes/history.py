"""SCD Type 2 dimension history and point-in-time lookups of dimension values for orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.changes.merge import to_baseline_changes, get_latest_changes
from tillroll.cleaning.feeds import CUSTOMERS, PRODUCTS, Feed
from tillroll.functions.money import dollars, order_cents
from tillroll.operators.as_of import as_of_join
from tillroll.operators.sliced_window import SlicedWindow, lead, lag, running_total
from tillroll.sources.scratch import materialize


def build_scd2_history(
    feed: Feed, clean_df: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and contiguous period of unchanged values.

    ``valid_from`` is inclusive and null for an exported row; ``valid_to`` is exclusive and null
    for the current row. Only keys present in the change log are sorted. A sliced window handles
    skew, since a single key may account for much of the log.
    """
    changes = get_latest_changes(feed, change_log, per_instant=True)
    changed_keys = change_log.select(feed.key, F.lit(True).alias("is_named")).distinct()
    baseline_df = materialize(clean_df.join(changed_keys, feed.key, "left"))
    baseline_changes = to_baseline_changes(
        baseline_df.filter("is_named").select(*feed.columns)
    )
    values = F.when(~F.col("is_deleted"), F.struct(*feed.value_columns))
    events = materialize(
        baseline_changes.unionByName(changes).select(
            feed.key, "changed_at", values.alias("values")
        )
    )
    transitions = materialize(
        _build_history_window(events, feed)
        .with_columns(events, earlier=lag("values"))
        .filter(~F.col("values").eqNullSafe(F.col("earlier")))
        .drop("earlier")
    )
    exists = F.isnotnull("values")
    history_df = (
        _build_history_window(transitions, feed)
        .with_columns(
            transitions,
            valid_to=lead("changed_at"),
            version_no=running_total(exists.cast("int")),
        )
        .filter(exists)
        .select(
            feed.key,
            F.col("version_no").cast("int"),
            "values.*",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )
    unchanged_df = baseline_df.filter(F.isnull("is_named")).select(
        *feed.columns, F.lit(1).alias("version_no")
    )
    return history_df.unionByName(unchanged_df, allowMissingColumns=True)


def _build_history_window(events: DataFrame, feed: Feed) -> SlicedWindow:
    return SlicedWindow.over(events, [feed.key], ["changed_at"])


def get_column_history(
    feed: Feed, clean_df: DataFrame, change_log: DataFrame, column: str
) -> DataFrame:
    """Return each key's ``column`` value in the export and after each change timestamp.

    Exported rows have a null ``changed_at``. The value is null once the key has been deleted.
    """
    changes = get_latest_changes(feed, change_log, per_instant=True)
    value = F.when(~F.col("is_deleted"), F.col(column)).alias(column)
    baseline_df, changed_df = (
        df.select(feed.key, "changed_at", value)
        for df in (to_baseline_changes(clean_df), changes)
    )
    return baseline_df.unionByName(changed_df)


def join_dimension_as_of(
    orders: DataFrame,
    feed: Feed,
    clean_df: DataFrame,
    change_log: DataFrame,
    column: str,
) -> DataFrame:
    """Add a dimension's ``<column>_then``, as of ``sent_at``, and its ``exported_<column>``.

    Each value is null if the key did not exist at that point in time.
    """
    events = get_column_history(feed, clean_df, change_log, column).select(
        feed.key,
        F.col("changed_at").alias("sent_at"),
        F.struct(column).alias("in_force"),
        F.when(F.isnull("changed_at"), F.col(column)).alias(f"exported_{column}"),
    )
    joined_df = as_of_join(orders, events, feed.key, "sent_at", "order_id")
    return joined_df.withColumn(f"{column}_then", F.col(f"in_force.{column}")).drop(
        "in_force"
    )


def price_orders_as_of(
    orders: DataFrame, products: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Compute each order's revenue at the price as of ``sent_at`` and at the exported price."""
    facts = orders.select("order_id", "product_id", "sent_at", "quantity", "discount")
    return join_dimension_as_of(facts, PRODUCTS, products, change_log, "price").select(
        "order_id",
        "product_id",
        "sent_at",
        "price_then",
        F.col("exported_price").alias("catalogue_price"),
        dollars(order_cents("price_then")).alias("revenue_then"),
        dollars(order_cents("exported_price")).alias("catalogue_revenue"),
    )


def aggregate_state_revenue_as_of(
    sales: DataFrame, customers: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Aggregate revenue, orders and customers by state as of ``sent_at`` and exported state."""
    facts = sales.select("order_id", "customer_id", "sent_at", "cents")
    sales_with_state = join_dimension_as_of(
        facts, CUSTOMERS, customers, change_log, "state"
    )
    return sales_with_state.groupBy("state_then", "exported_state").agg(
        dollars(F.sum("cents")).alias("total_revenue"),
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
