"""The customer, product and order feeds, with their validation rules and transformations.

The rules are defined once here and shared by batch cleaning, quality reports, quarantine, change
merging and streaming, so they cannot drift apart.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import is_iso_date
from tillroll.functions.text import null_if_empty, single_spaced, state_name, title_case
from tillroll.operators.selection import first_per_key
from tillroll.operators.sieve import split_by_duplicate_keys
from tillroll.sources import schemas

UNKNOWN = "Unknown"
UNKNOWN_PRODUCT = "Unknown Product"


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed whose first column is its primary key.

    Rules and transformations expect empty strings to be converted to null; see :meth:`normalized`.
    """

    name: str
    raw_schema: StructType
    value_rules: Callable[[], dict[str, Column]]
    tidying: Callable[[], dict[str, Column]]
    date_column: str | None = None

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.raw_schema.names[0]

    @property
    def columns(self) -> list[str]:
        """All columns, in schema order."""
        return list(self.raw_schema.names)

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns."""
        return self.columns[1:]

    @property
    def raw_table(self) -> str:
        """The name of the raw export table."""
        return f"raw_{self.name}"

    @property
    def change_table(self) -> str:
        """The name of the change log table, which records changes made after the export."""
        return f"{self.key.removesuffix('_id')}_changes"

    @property
    def clean_table(self) -> str:
        """The name of the cleaned table."""
        return f"{self.name}_clean"

    @property
    def clean_schema(self) -> StructType:
        """The raw schema with the date column, if any, typed as a date."""
        types = {field.name: field.dataType for field in self.raw_schema}
        return schemas.columns(**types | self._for_date(lambda _: schemas.DATE))

    @cached_property
    def rules(self) -> dict[str, Column]:
        """Predicates keyed by rule name. Each is true on a violation and is never null."""
        rules = {"missing_id": F.isnull(self.key), **self.value_rules()}
        if self.date_column:
            rules["bad_date"] = ~is_iso_date(self.date_column)
        return rules

    @cached_property
    def is_valid(self) -> Column:
        """Whether a row passes all validation rules."""
        return ~reduce(operator.or_, self.rules.values())

    @cached_property
    def broken_rules(self) -> Column:
        """The names of the rules that a row violates, in alphabetical order."""
        names = (F.when(self.rules[name], name) for name in sorted(self.rules))
        return F.array_compact(F.array(*names))

    @cached_property
    def precedence(self) -> Column:
        """A struct sort key for aggregations; its minimum is the row :meth:`candidates` keeps."""
        pairs = (
            (F.isnull(name).alias(f"no_{name}"), name) for name in self.value_columns
        )
        return F.struct(*chain.from_iterable(pairs))

    def normalized(self, raw_df: DataFrame) -> DataFrame:
        """Convert empty strings to null."""
        return raw_df.withColumns(self._empty_as_null)

    def beside_original(self, raw_df: DataFrame) -> DataFrame:
        """Normalize rows, preserving their raw values in the ``original`` struct."""
        return self.normalized(raw_df.withColumn("original", F.struct(*self.columns)))

    def candidates(self, raw_df: DataFrame, *tie_breakers: str) -> DataFrame:
        """Deduplicate to one normalized row per ID, regardless of validity.

        Keeps the first row ordered by the non-key columns, nulls last. The result is independent
        of row order and partitioning, and the same single shuffle also removes exact duplicates.
        """
        keyed_df = self.normalized(raw_df.filter(F.col(self.key) != ""))
        return first_per_key(keyed_df, [self.key], [*self._nulls_last, *tie_breakers])

    def accepted(self, df: DataFrame) -> DataFrame:
        """Filter normalized rows to valid ones and standardize them. Extra columns pass through."""
        return self.tidied(df.filter(self.is_valid))

    def tidied(self, df: DataFrame) -> DataFrame:
        """Standardize text, fill defaults and parse the date column of normalized rows."""
        return df.withColumns(self._tidy_columns)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate by ID, drop invalid rows and standardize the rest."""
        return self.accepted(self.candidates(raw_df.select(*self.columns)))

    def clean_stored(self, raw_df: DataFrame) -> DataFrame:
        """Return the same rows as :meth:`clean`, for input that can be scanned three times.

        Rows with a unique ID need no deduplication, so they skip the shuffle.
        """
        duplicates_df, unique_df = split_by_duplicate_keys(
            raw_df.select(*self.columns), self.key
        )
        return self.accepted(self.normalized(unique_df)).unionByName(
            self.clean(duplicates_df)
        )

    @cached_property
    def _empty_as_null(self) -> dict[str, Column]:
        string_columns = [
            field.name for field in self.raw_schema if field.dataType == schemas.TEXT
        ]
        return {name: null_if_empty(name) for name in string_columns}

    @cached_property
    def _nulls_last(self) -> list[Column]:
        return [F.asc_nulls_last(name) for name in self.value_columns]

    @cached_property
    def _tidy_columns(self) -> dict[str, Column]:
        return self.tidying() | self._for_date(
            lambda name: F.col(name).try_cast("date")
        )

    def _for_date(self, value_fn: Callable[[str], object]) -> dict:
        return (
            {self.date_column: value_fn(self.date_column)} if self.date_column else {}
        )


def _customer_rules() -> dict[str, Column]:
    return {"missing_name": F.isnull("customer_name")}


def _customer_transforms() -> dict[str, Column]:
    return {
        "customer_name": title_case("customer_name"),
        "city": F.coalesce(F.trim("city"), F.lit(UNKNOWN)),
        "state": F.coalesce(state_name("state"), F.lit(UNKNOWN)),
    }


def _product_rules() -> dict[str, Column]:
    price = F.col("price")
    # Spark orders NaN above infinity, so the upper bound rejects both.
    return {"bad_price": price.isNull() | (price <= 0) | (price >= float("inf"))}


def _product_transforms() -> dict[str, Column]:
    return {
        "product_name": F.coalesce(title_case("product_name"), F.lit(UNKNOWN_PRODUCT)),
        "category": title_case(single_spaced("category")),
    }


def _discount_or_zero() -> Column:
    return F.nanvl(F.coalesce("discount", F.lit(0.0)), F.lit(0.0))


def _order_rules() -> dict[str, Column]:
    return {
        "missing_customer": F.isnull("customer_id"),
        "missing_product": F.isnull("product_id"),
        "bad_quantity": F.isnull("quantity") | (F.col("quantity") < 1),
        "bad_discount": (_discount_or_zero() < 0) | (_discount_or_zero() > 1),
    }


def _order_transforms() -> dict[str, Column]:
    return {"discount": _discount_or_zero()}


CUSTOMERS = Feed(
    "customers",
    schemas.RAW_CUSTOMERS,
    _customer_rules,
    _customer_transforms,
    "registration_date",
)
PRODUCTS = Feed("products", schemas.RAW_PRODUCTS, _product_rules, _product_transforms)
ORDERS = Feed(
    "orders", schemas.RAW_ORDERS, _order_rules, _order_transforms, "order_date"
)
FEEDS = (CUSTOMERS, PRODUCTS, ORDERS)
