"""Inject known defects into clean tables to test cleaning and monitoring at full scale.

Rows are sampled by a hash of their id, so the selection is deterministic across runs, row orders
and task retries. Defects on the same column are mutually exclusive, so one cannot overwrite
another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.cleaning.feeds import Feed
from tillroll.functions.text import state_code
from tillroll.sources.tables import write_parquet

# Typical invalid values found in shop exports, which cleaning must reject.
BAD_DATES = ("N/A", "0000-00-00", "13/32/2022")
BAD_PRICES = (-99.99, -1.0, 0.0)
BAD_QUANTITIES = (-5, -3, -1, 0)
BAD_DISCOUNTS = (-0.1, 1.5, 2.0)

_DRAWS_PER_PERCENT = 10_000
_COPIES = "_copies"


@dataclass(frozen=True, eq=False)
class Defect:
    """A defect that sets ``column`` to ``value`` in the given ``percent`` of rows."""

    name: str
    percent: float
    column: str
    value: Column | None = None


def customer_defects() -> list[Defect]:
    """Return customer defects: nulls, inconsistent state spellings, invalid dates, duplicates."""
    return [
        Defect("null_name", 3, "customer_name"),
        Defect("null_city", 2, "city"),
        Defect("null_state", 2, "state"),
        Defect("state_code", 10, "state", F.coalesce(state_code("state"), "state")),
        Defect("state_upper", 5, "state", F.upper("state")),
        Defect("state_lower", 5, "state", F.lower("state")),
        Defect(
            "bad_date",
            1.4,
            "registration_date",
            _pick_by_hash(BAD_DATES, "customer_id"),
        ),
        duplicates(3),
    ]


def product_defects() -> list[Defect]:
    """Return product defects: nulls, inconsistent category casing, invalid prices, duplicates."""
    return [
        Defect("null_name", 2.5, "product_name"),
        Defect("null_price", 3, "price"),
        Defect("category_upper", 8, "category", F.upper("category")),
        Defect("category_lower", 4, "category", F.lower("category")),
        Defect("bad_price", 1.9, "price", _pick_by_hash(BAD_PRICES, "product_id")),
        duplicates(3),
    ]


def order_defects(customers: DataFrame, products: DataFrame) -> list[Defect]:
    """Return order defects: orphan foreign keys, nulls, out-of-range values, duplicates."""
    return [
        Defect(
            "orphan_customer", 2, "customer_id", _unused_id(customers, "customer_id")
        ),
        Defect("orphan_product", 2, "product_id", _unused_id(products, "product_id")),
        Defect("null_quantity", 2, "quantity"),
        Defect("null_discount", 5, "discount"),
        Defect(
            "bad_quantity", 0.3, "quantity", _pick_by_hash(BAD_QUANTITIES, "order_id")
        ),
        Defect(
            "bad_discount", 0.2, "discount", _pick_by_hash(BAD_DISCOUNTS, "order_id")
        ),
        duplicates(2.5),
    ]


def duplicates(percent: float) -> Defect:
    """Return a defect that duplicates rows exactly, including any other injected defects."""
    return Defect("duplicate", percent, _COPIES, F.lit(2))


def write_with_defects(
    feed: Feed, clean_df: DataFrame, defects: Sequence[Defect], path: str, seed: int = 0
) -> tuple[int, dict[str, int]]:
    """Write a copy of ``clean_df`` with injected defects, using the feed's raw schema.

    Return the input row count and the number of rows affected by each defect.
    """
    column_exprs = {
        field.name: F.col(field.name).cast(field.dataType) for field in feed.raw_schema
    }
    column_exprs[_COPIES] = F.lit(1)
    defect_metrics = {}
    bucket_offsets = defaultdict(int)
    for defect in defects:
        key_hash = F.xxhash64(feed.key, F.lit(f"{defect.column}/{seed}"))
        bucket = F.pmod(key_hash, 100 * _DRAWS_PER_PERCENT)
        start_bucket = bucket_offsets[defect.column]
        bucket_offsets[defect.column] += round(defect.percent * _DRAWS_PER_PERCENT)
        is_sampled = bucket.between(start_bucket, bucket_offsets[defect.column] - 1)
        column_exprs[defect.column] = F.when(is_sampled, defect.value).otherwise(
            column_exprs[defect.column]
        )
        defect_metrics[defect.name] = F.count_if(is_sampled).alias(defect.name)

    observation = Observation()
    dirty_df = (
        clean_df.observe(
            observation, F.count("*").alias("_rows"), *defect_metrics.values()
        )
        .withColumns(column_exprs)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), _COPIES)))
    )
    write_parquet(dirty_df.select(*feed.columns), path)
    counts = observation.get
    return counts["_rows"], {name: counts[name] for name in defect_metrics}


def _pick_by_hash(values: Sequence, key: str) -> Column:
    return F.get(F.lit(list(values)), F.pmod(F.hash(key), len(values)))


def _unused_id(dimension_df: DataFrame, key: str) -> Column:
    """Build an id that sorts after the dimension's maximum key, so it cannot match any row."""
    max_id = dimension_df.agg(F.max(key)).first()[0] or ""
    return F.concat(
        F.lit(f"{max_id}-"), F.pmod(F.hash("order_id"), 1000).cast("string")
    )
