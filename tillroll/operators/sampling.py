"""Exact, deterministic stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import integer_divide
from tillroll.operators.joins import lookup
from tillroll.session import shuffle_partitions

_MIN_BUCKET_BITS = 9


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's n rows; adds ``draw_no``, ``weight``.

    The rows with the lowest hash of their unique ``key`` are selected, so the sample is uniform
    and deterministic. Hashes are evenly distributed, and a histogram of their leading bits shows
    which buckets hold the lowest ones. Only those buckets are sorted, each independently.
    """
    # Use enough buckets for each to fit in a task, but few enough for map-side aggregation.
    bucket_bits = max(_MIN_BUCKET_BITS, shuffle_partitions(df).bit_length())
    key_hash = F.xxhash64(F.lit(seed), key)
    bucket_cols = ["_stratum", "_bucket"]
    bucketed = df.withColumns(
        {
            "_stratum": F.struct(*strata),
            "_bucket": F.shiftright(key_hash, 64 - bucket_bits),
        }
    )
    by_stratum = Window.partitionBy("_stratum")
    stratum_size = F.col("_size")
    sample_size = F.col("_draws")
    target_buckets = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(
            *bucket_cols,
            F.sum("count").over(by_stratum).alias("_size"),
            (F.sum("count").over(by_stratum.orderBy("_bucket")) - F.col("count")).alias(
                "_before"
            ),
        )
        .withColumn("_draws", integer_divide(stratum_size + (one_in - 1), one_in))
        .filter(F.col("_before") < sample_size)
    )
    row_num = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(key_hash, key)
    )
    return (
        lookup(bucketed, target_buckets, bucket_cols)
        .withColumn("draw_no", F.col("_before") + row_num)
        .filter(F.col("draw_no") <= sample_size)
        .select(*df.columns, "draw_no", (stratum_size / sample_size).alias("weight"))
    )
