"""The data model shared by all reports: a shop's customers, products and sales."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cleaning.jobs import clean_customers, clean_orders, clean_products
from tillroll.functions.dates import calendar_fields
from tillroll.functions.money import dollars, order_cents
from tillroll.operators.joins import lookup
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize

_MEASURES = ("cents", "orders", "units")
_BY_CUSTOMER = ("customer_id",)
_IS_REGISTERED = "_is_registered"


def price_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build sales by joining clean orders to products and adding revenue in cents and dollars.

    Orders for products missing from the clean catalogue have no price and are dropped.
    """
    return (
        lookup(orders, products, "product_id")
        .withColumn("cents", order_cents())
        .withColumn("revenue", dollars("cents"))
    )


@cache
def sales_measures() -> tuple[Column, ...]:
    """Return aggregate expressions for the additive measures: ``cents``, ``orders``, ``units``."""
    return (
        F.sum("cents").alias("cents"),
        F.count("*").alias("orders"),
        F.sum("quantity").alias("units"),
    )


@cache
def summed_measures() -> tuple[Column, ...]:
    """Return expressions that roll up the sales measures from pre-aggregated rows."""
    return (
        F.sum("cents").alias("cents"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.sum("units").alias("units"),
    )


@dataclass(frozen=True, eq=False)
class Shop:
    """Lazily loaded DataFrames for one shop.

    ``sales`` has one row per clean order of a clean product, with the columns of both plus
    ``cents``, ``revenue``, ``order_year``, ``order_month`` and ``month_start``. A sale may
    reference an unknown customer. Customers are joined only by the reports that need them, and
    after aggregation wherever possible.
    """

    load_sales: Callable[[], DataFrame]
    products: DataFrame
    load_customers: Callable[[], DataFrame]
    subtotals: tuple[DataFrame, ...] = ()
    load_orders: Callable[[], DataFrame] | None = None
    accounts: DataFrame | None = None

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Create a shop from the raw exports in ``data_dir``, cleaning them on read."""
        products = clean_products(spark, data_dir)
        load_orders = partial(clean_orders, spark, data_dir)
        load_customers = partial(clean_customers, spark, data_dir)

        def load_sales() -> DataFrame:
            sales = price_orders(load_orders(), products)
            return sales.select(
                "*", *calendar_fields("order_year", "order_month", "month_start")
            )

        return cls(load_sales, products, load_customers, load_orders=load_orders)

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact table."""
        return self.load_sales()

    @cached_property
    def customers(self) -> DataFrame:
        """The clean customer dimension."""
        return self.load_customers()

    def materialized(self) -> Shop:
        """Return a copy of this shop backed by materialized scratch tables."""
        tables = (self.sales, self.products, self.customers)
        writes = [partial(materialize, df) for df in tables]
        sales, products, customers = run_concurrently(
            self.products.sparkSession, writes
        )
        return Shop(lambda: sales, products, lambda: customers)

    def totals(self, *keys: str) -> DataFrame:
        """Aggregate ``cents``, ``orders`` and ``units`` by the given sales columns."""
        for subtotal in self.subtotals:
            if subtotal.columns == [*keys, *_MEASURES]:
                return subtotal
            if set(keys) <= set(subtotal.columns):
                return subtotal.groupBy(*keys).agg(*summed_measures())
        return self.sales.groupBy(*keys).agg(*sales_measures())

    def known_buyers(self) -> DataFrame:
        """Return registered customers with at least one sale, along with their :meth:`totals`."""
        if self.accounts is None:
            return self.totals("customer_id").join(self.customers, "customer_id")
        buyers = self.accounts.filter(F.isnotnull("orders"))
        return buyers.filter(_IS_REGISTERED).drop(_IS_REGISTERED)

    def idle_customers(self) -> DataFrame:
        """Return registered customers with no sales."""
        if self.accounts is None:
            return self.customers.join(
                self.totals("customer_id"), "customer_id", "left_anti"
            )
        return self.accounts.filter(F.isnull("orders")).select(*self.customers.columns)

    def ordered_product_ids(self) -> DataFrame:
        """Return the distinct ids of sold products, possibly including ids not in the catalogue.

        If sales have not been priced yet, read the ids from orders to avoid the product join.
        """
        df = self.load_orders() if self.load_orders else self.totals("product_id")
        return df.select("product_id").distinct()

    def with_subtotals(self, *grains: Sequence[str]) -> Shop:
        """Return a copy of this shop with totals materialized at the given grains, smallest first.

        Reports can then reuse these aggregates instead of rescanning sales. Per-customer totals
        are pre-joined to customers and stored as ``accounts``, so no report repeats that join.
        """

        def build_subtotal(grain: tuple[str, ...]) -> DataFrame:
            if grain != _BY_CUSTOMER:
                return self.totals(*grain)
            registered_customers = self.customers.withColumn(
                _IS_REGISTERED, F.lit(True)
            )
            return self.totals(*grain).join(registered_customers, "customer_id", "full")

        writes = {
            grain: partial(materialize, build_subtotal(grain), "zstd")
            for grain in map(tuple, grains)
        }
        tables = run_concurrently(self.sales.sparkSession, writes.values())
        tables_by_grain = dict(zip(writes, tables, strict=True))
        subtotals = tuple(
            table.filter(F.isnotnull("orders")).select(*grain, *_MEASURES)
            for grain, table in tables_by_grain.items()
        )
        return replace(
            self, subtotals=subtotals, accounts=tables_by_grain.get(_BY_CUSTOMER)
        )

    def with_customer(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Left join customer attributes on ``customer_id``; unknown customers get nulls."""
        missing_columns = [name for name in attributes if name not in df.columns]
        if not missing_columns:
            return df
        return lookup(
            df,
            self.customers.select("customer_id", *missing_columns),
            "customer_id",
            "left",
        )
