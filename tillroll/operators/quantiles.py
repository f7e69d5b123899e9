"""Exact quantiles without sorting a whole group or holding it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import integer_divide

# Values in a bucket differ by at most 0.1%, and the bigint range spans fewer than 90,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1_000


def exact_quantiles(df: DataFrame, group_col: str, value_col: str, q: int) -> DataFrame:
    """Compute the exact q-quantiles of each group; returns ``(group_col, cut_no, value_col)``.

    For a group of n integers, cut point c is the value at ascending rank ``ceil(c * n / q)``. A
    log-scale histogram locates the bucket containing each cut point, and only the distinct values
    in those buckets are sorted. Neither column may be null.
    """
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = df.withColumn("band", bucket)
    group_window = Window.partitionBy(group_col)
    bucket_window = Window.partitionBy(group_col, "cut_no").orderBy(value_col)
    rank = F.col("place")
    target_buckets = (
        bucketed.groupBy(group_col, "band")
        .count()
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn("reached", F.sum("count").over(group_window.orderBy("band")))
        .withColumn("cut_no", F.explode(F.sequence(F.lit(1), F.lit(q - 1))))
        .withColumn(
            "place", integer_divide(F.col("cut_no") * F.col("size") + (q - 1), q)
        )
        .filter(_contains_rank(rank))
        .select(
            group_col,
            "band",
            "cut_no",
            (rank - F.col("reached") + F.col("count")).alias("place"),
        )
    )
    return (
        bucketed.groupBy(group_col, "band", value_col)
        .count()
        .join(target_buckets, [group_col, "band"])
        .withColumn("reached", F.sum("count").over(bucket_window))
        .filter(_contains_rank(rank))
        .select(group_col, "cut_no", value_col)
    )


def _contains_rank(rank: Column) -> Column:
    """Check whether ``rank`` falls in the range ``(reached - count, reached]``."""
    return (F.col("reached") - F.col("count") < rank) & (rank <= F.col("reached"))
