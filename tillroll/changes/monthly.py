"""Sales partitioned by month, with incremental refreshes that rewrite only affected months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.changes.merge import get_latest_changes
from tillroll.cleaning.feeds import ORDERS
from tillroll.functions.dates import calendar_fields
from tillroll.functions.money import dollars
from tillroll.operators.joins import lookup
from tillroll.shop import price_orders
from tillroll.sources import files
from tillroll.sources.schemas import INT, TEXT, WHOLE_CENTS, columns, concat_schemas
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_parquet, write_parquet
from tillroll.sources.versioned import VersionedTable

_SALES_SCHEMA = concat_schemas(
    ORDERS.clean_schema, columns(cents=WHOLE_CENTS, year_month=TEXT)
)


class MonthlySales:
    """Month-partitioned sales and a versioned table of monthly totals.

    A rewritten month goes to a new partition, ``sales/revision=N/year_month=...``, and its row in
    the totals table references that revision. Committing the totals therefore updates sales and
    totals atomically, and an interrupted refresh leaves both unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._sales_path = files.join_path(folder, "sales")
        self.totals = VersionedTable(
            spark, files.join_path(folder, "monthly_totals"), ["year_month"]
        )

    def load(self, orders: DataFrame, products: DataFrame) -> None:
        """Build sales from cleaned orders and write them as revision 0, unless it exists."""
        if not self.totals.has(0):
            self._commit(_build_sales(orders, products), revision=0, months=[])

    def refresh(self, change_log: DataFrame, products: DataFrame) -> list[str]:
        """Apply the full order change log since the initial load and return the restated months.

        A month is restated if any of its sales is inserted, deleted or updated, even if its totals
        are unchanged. If no month is affected, as when a log is replayed, nothing is written.
        """
        changes = materialize(get_latest_changes(ORDERS, change_log))
        current_sales = self.sales()
        new_rows = _build_sales(changes.filter(~F.col("is_deleted")), products)
        # Find the months with changed orders by ID alone, then join full rows only for those.
        candidate_months = _collect_months(
            lookup(current_sales, changes, "order_id", "left_semi")
        )
        candidate_sales = current_sales.filter(
            F.col("year_month").isin(candidate_months)
        )
        old_rows = lookup(candidate_sales, changes, "order_id", "left_semi")
        changed_rows = (
            old_rows.unionByName(new_rows)
            .groupBy(*_SALES_SCHEMA.names)
            .count()
            .filter(F.col("count") == 1)
        )
        months = _collect_months(changed_rows)
        if months:
            restated = lookup(
                current_sales, changes, "order_id", "left_anti"
            ).unionByName(new_rows)
            in_months = F.col("year_month").isin(months)
            self._commit(restated.filter(in_months), self.totals.next_version(), months)
        return months

    def sales(self) -> DataFrame:
        """Return the current sales, pruning superseded partitions."""
        partition_key = F.concat_ws("/", "revision", "year_month")
        current_partitions = [
            row[0] for row in self.totals.read().select(partition_key).collect()
        ]
        schema = concat_schemas(_SALES_SCHEMA, columns(revision=INT))
        all_revisions = read_parquet(self._spark, self._sales_path, schema)
        return all_revisions.filter(partition_key.isin(current_partitions)).drop(
            "revision"
        )

    def restatement(self, since: int) -> DataFrame:
        """Compare the totals at revision ``since`` with current totals for each month with sales."""

        def read_totals(version: int | None, suffix: str) -> DataFrame:
            return self.totals.read(version).select(
                "year_month",
                F.col("order_count").alias(f"orders_{suffix}"),
                F.col("revenue").alias(f"revenue_{suffix}"),
                F.col("revision").alias(f"revision_{suffix}"),
            )

        return (
            read_totals(None, "after")
            .join(read_totals(since, "before"), "year_month", "left")
            .fillna(0)
            .filter(F.col("orders_before") + F.col("orders_after") > 0)
            .select(
                "year_month",
                "orders_before",
                "orders_after",
                "revenue_before",
                "revenue_after",
                (F.col("revision_after") > since).alias("is_restated"),
            )
        )

    def _commit(self, sales: DataFrame, revision: int, months: Sequence[str]) -> None:
        """Write a revision and upsert its totals, using 0 for any of ``months`` without sales."""
        path = files.join_path(self._sales_path, f"revision={revision}")
        write_parquet(sales, path, ["year_month"])
        month_placeholders = self._spark.range(0, 1, 1, 1).select(
            F.explode(F.lit(list(months)).cast("array<string>")).alias("year_month")
        )
        totals = (
            read_parquet(self._spark, path, _SALES_SCHEMA)
            .unionByName(month_placeholders, allowMissingColumns=True)
            .groupBy("year_month")
            .agg(
                F.count("cents").alias("order_count"),
                dollars(F.coalesce(F.sum("cents"), F.lit(0))).alias("revenue"),
            )
        )
        self.totals.upsert(totals.withColumn("revision", F.lit(revision)), revision)


def _collect_months(sales: DataFrame) -> list[str]:
    return sorted(
        row.year_month for row in sales.select("year_month").distinct().collect()
    )


def _build_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    priced_orders = price_orders(orders, products)
    return priced_orders.select(
        *ORDERS.columns, "cents", *calendar_fields("year_month")
    )
