"""The dashboard's star schema and its referential integrity checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_fields
from tillroll.operators.joins import lookup
from tillroll.session import run_concurrently
from tillroll.shop import Shop
from tillroll.sources import files
from tillroll.sources.tables import store

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "price",
    "discount",
    "revenue",
)


def build_date_range(df: DataFrame) -> DataFrame:
    """Return every date from the earliest to the latest ``order_date``; empty for empty input."""
    date_range = df.agg(
        F.sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    return date_range.select(F.explode("days").alias("order_date"))


def build_date_dimension(sales: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day of the sales period, with or without sales."""
    fields = calendar_fields("year_month", "order_year", "order_month", "order_day")
    return build_date_range(sales).select("order_date", *fields)


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its three dimensions."""

    fact_orders: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    dim_date: DataFrame

    @classmethod
    def store(cls, shop: Shop, output_dir: str) -> StarSchema:
        """Overwrite the four tables in ``output_dir`` and return them as read back.

        The dimensions include members without sales. A sale to an unknown customer keeps its id
        and has no dimension row.
        """

        def write_table(name: str, df: DataFrame) -> DataFrame:
            return store(df, files.join_path(output_dir, name))

        tables = {
            "fact_orders": shop.sales.select(*FACT_COLUMNS),
            "dim_customers": shop.customers.select(
                "customer_id", "customer_name", "city", "state"
            ),
            "dim_products": shop.products,
        }
        facts, customers, products = run_concurrently(
            shop.sales.sparkSession,
            [partial(write_table, *table) for table in tables.items()],
        )
        return cls(
            facts,
            customers,
            products,
            write_table("dim_date", build_date_dimension(facts)),
        )

    def flattened(self) -> DataFrame:
        """Denormalise the fact table by joining state, category and month from the dimensions."""
        df = self.fact_orders
        relationships = self._relationships()
        # Join products first: pricing leaves the facts in product order, which compresses best
        # for that join.
        for name in ("dim_products", "dim_customers", "dim_date"):
            dimension, key = relationships[name]
            attributes = {"state", "category", "year_month"}.intersection(
                dimension.columns
            )
            df = lookup(df, dimension.select(key, *attributes), key, "left")
        return df.select(*FACT_COLUMNS, "state", "category", "year_month")

    def integrity(self) -> DataFrame:
        """Report per dimension whether every fact matches exactly one row, with mismatch counts."""
        checks = (
            self._check(name, *relationship)
            for name, relationship in self._relationships().items()
        )
        return reduce(DataFrame.unionByName, checks)

    def _relationships(self) -> dict[str, tuple[DataFrame, str]]:
        return {
            "dim_customers": (self.dim_customers, "customer_id"),
            "dim_products": (self.dim_products, "product_id"),
            "dim_date": (self.dim_date, "order_date"),
        }

    def _check(self, name: str, dimension: DataFrame, key: str) -> DataFrame:
        """Compare fact and dimension counts per key, avoiding join fan-out on duplicate keys."""
        fact_count = F.col("facts")
        member_count = F.col("members")
        key_counts = (
            self.fact_orders.select(key, F.lit(True).alias("is_fact"))
            .unionByName(dimension.select(key, F.lit(False).alias("is_fact")))
            .groupBy(key)
            .agg(
                F.count_if("is_fact").alias("facts"),
                F.count_if(~F.col("is_fact")).alias("members"),
            )
        )
        metrics = key_counts.agg(
            F.sum(member_count).alias("dimension_rows"),
            F.count_if(member_count > 1).alias("repeated_keys"),
            F.sum(F.when(fact_count == 0, member_count)).alias("unused_rows"),
            F.sum(F.when(member_count == 0, fact_count)).alias("unmatched_facts"),
            F.count_if(member_count == 0).alias("unmatched_keys"),
        ).fillna(0)
        is_valid = (F.col("repeated_keys") == 0) & (F.col("unmatched_facts") == 0)
        return metrics.select(
            F.lit(name).alias("dimension"), "*", is_valid.alias("is_sound")
        )
