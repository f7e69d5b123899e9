"""Top-N selection per group.

Spark applies a ``row_number`` limit in every map task before the shuffle, so each task shuffles
only its local top N rows per group, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.hashing import short_hash


def top_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position_col``."""
    row_num = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(position_col, row_num).filter(F.col(position_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order."""
    return top_per_group(df, [short_hash(*keys), *keys], order_by, 1, "_place").drop(
        "_place"
    )
