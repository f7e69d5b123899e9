"""Spark session helpers.

The library uses the caller's session and never changes its SQL settings. Results do not depend on
the session's time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

RECOMMENDED_SETTINGS = {
    # Let AQE choose broadcast joins and split skewed partitions based on runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A full run generates several hundred classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str = "tillroll") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, used as a proxy for cluster size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small jobs use the cores that a large job leaves idle. The actions inherit the
    caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def status_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of status rows, such as the row count of each written table.

    Converting via Arrow produces a local relation, which can be read without a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
