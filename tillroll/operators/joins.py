"""Skew-tolerant fact-to-dimension joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    fact_df: DataFrame, dim_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join that tolerates hot keys in the facts, such as a guest account.

    No broadcast is forced: Spark broadcasts the dimension if its measured size allows it, and
    otherwise splits the skewed shuffle partitions of the fact table across many tasks.

    The join uses a hash of the key, followed by a comparison of the key itself, for two reasons:

    * Spark only splits a skewed join whose sides are shuffled for that join alone and whose output
      partitioning is not reused. A dimension that was just deduplicated by the key, or a
      downstream ``groupBy`` on the key, would silently disable skew join optimisation.
    * Spark uses radix sort for a single numeric key, several times faster than sorting string IDs.

    The hash is computed both before and after the shuffle. As a column it would add incompressible
    data to every shuffled row.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dim_keys = {name: f"_their_{name}" for name in keys}
    # Use between() because an "=" comparison would become part of the join key.
    keys_equal = (
        F.col(key).between(F.col(dim_keys[key]), F.col(dim_keys[key])) for key in keys
    )
    join_conditions = [F.xxhash64(*keys) == F.xxhash64(*dim_keys.values()), *keys_equal]
    joined = fact_df.join(dim_df.withColumnsRenamed(dim_keys), join_conditions, how)
    return joined.drop(*dim_keys.values())


def anti_join_large_table(
    batch_df: DataFrame, large_df: DataFrame, key: str
) -> DataFrame:
    """Return batch rows whose key is not in a much larger table. Keys must be unique in both.

    A plain anti-join can only broadcast its right side, so it would shuffle the large table.
    Finding the matching keys first needs only a scan of that table, provided the batch is small.
    """
    matched_keys = lookup(large_df.select(key), batch_df.select(key), key, "left_semi")
    return lookup(batch_df, matched_keys, key, "left_anti")
