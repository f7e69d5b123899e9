"""Detect heavy hitters: high-frequency keys that can cause data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import null_if_empty

HEAVY_HITTER_SHARE = 0.005

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. This
# many counters per possible heavy hitter keeps the error below one eighth of the share threshold.
_COUNTERS_PER_HEAVY_HITTER = 28
_MERGE_GROUPS = 256


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return values occurring in at least ``min_share`` of rows in any of the string ``columns``.

    Less frequent values may also be returned, but none below half the threshold. The table is
    scanned once and only fixed-size sketches are shuffled, regardless of cardinality. Sketches are
    merged in two stages so that no single task receives all of them.
    """
    max_items_tracked = F.lit(round(_COUNTERS_PER_HEAVY_HITTER / min_share))
    top_k = F.lit(round(2 / min_share))
    sketches = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", null_if_empty(name), max_items_tracked
            ).alias(name)
            for name in columns
        ),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        sketches.unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            "*",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= 0.75 * min_share * F.col("total_rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("approx_rows"),
            "total_rows",
        )
    )
