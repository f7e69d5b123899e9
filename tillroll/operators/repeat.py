"""Row replication driven by a count column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shuffle_partitions

BLOCK_ROWS = 100_000


def repeat_rows(
    df: DataFrame,
    count_col: str,
    index_col: str = "copy_no",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Each count is first split into blocks that are repartitioned across all tasks, so that a row
    with a count in the billions is not exploded by a single task.
    """
    count = F.col(count_col).cast("bigint")
    start = F.col("_block_start")
    # Blocks are tiny until exploded; an explicit partition count stops AQE from coalescing them.
    num_partitions = shuffle_partitions(df)
    return (
        df.filter(count > 0)
        .withColumn(
            "_block_start", F.explode(F.sequence(F.lit(1), count, F.lit(block_rows)))
        )
        .repartition(num_partitions, start, *df.columns)
        .withColumn(
            index_col,
            F.explode(F.sequence(start, F.least(start + block_rows - 1, count))),
        )
        .drop("_block_start", count_col)
    )
