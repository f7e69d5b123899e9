"""Partition rebalancing for aggregations on high-cardinality keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.hashing import short_hash


def rebalance_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows with equal keys, while letting Spark split oversized partitions.

    Without co-location, each aggregation task holds nearly as many groups as rows. With it, each
    task holds only its own share of the groups. Nothing depends on this partitioning, so a hot key
    is still aggregated across many tasks.
    """
    return (
        df.withColumn("_lot", short_hash(*keys)).hint("rebalance", "_lot").drop("_lot")
    )
