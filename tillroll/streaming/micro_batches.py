"""Streaming readers for input tables and exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import status_frame
from tillroll.sources import files
from tillroll.sources.schemas import BIGINT, INPUT_TABLES, columns, concat_schemas
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.tables import cluster_by_partition, require_input_path

BATCH_ID = "batch_id"


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a file stream.

    With an ``interval``, such as ``"5 minutes"``, the query runs until it is stopped. Without one,
    it processes the available files and terminates; the next run resumes from the checkpoint.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, data_dir: str, table: str, trigger_config: Pace
) -> DataFrame:
    """Read an input table's existing and newly arriving files as a stream."""
    parent_dir, _, name = require_input_path(spark, data_dir, table).rpartition("/")
    # The file source accepts a single file only as a glob pattern, which also matches a directory.
    pattern = files.join_path(files.glob_escape(parent_dir), f"{{{name}}}")
    reader = spark.readStream.schema(INPUT_TABLES[table])
    return reader.option("maxFilesPerTrigger", trigger_config.files_per_batch).parquet(
        pattern
    )


def read_streams(
    spark: SparkSession, data_dir: str, tables: Sequence[str], trigger_config: Pace
) -> DataFrame:
    """Union table streams so they share a checkpoint; split them with :func:`select_table_rows`."""
    struct_streams = (
        read_stream(spark, data_dir, table, trigger_config).select(
            F.struct("*").alias(table)
        )
        for table in tables
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_streams
    )


def select_table_rows(batch_df: DataFrame, table: str) -> DataFrame:
    """Select one table's rows from a micro-batch of :func:`read_streams`."""
    return batch_df.filter(F.isnotnull(table)).select(f"{table}.*")


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_config: Pace,
) -> None:
    """Call ``write_batch`` with each micro-batch and its ID, checkpointing under ``folder``."""
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    query = (
        stream_df.writeStream.foreachBatch(write_batch_with_cleanup)
        .option("checkpointLocation", files.join_path(folder, "_checkpoint"))
        .trigger(**trigger_kwargs)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class AppendTable:
    """A plain partitioned Parquet table that a stream appends to.

    The batch ID is the innermost partition, so a replayed batch overwrites only its own files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the table."""
        (
            cluster_by_partition(batch_df.select(*self.schema.names), self.partition_by)
            .withColumn(BATCH_ID, F.lit(batch_id))
            .write.mode("overwrite")
            .options(compression="snappy", partitionOverwriteMode="dynamic")
            .partitionBy(*self.partition_by, BATCH_ID)
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` column."""
        return self._read([self.path])

    def partitions(self) -> list[str]:
        """List the values of the first partition column as they appear in the directory names."""
        partition_dirs = files.list_entries(
            self.spark, self.path, f"{self.partition_by[0]}=*"
        )
        return [entry.name.partition("=")[2] for entry in partition_dirs]

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the top-level partitions with the given values, without listing the others."""
        return self._read(
            files.join_path(self.path, f"{self.partition_by[0]}={value}")
            for value in values
        )

    def _read(self, paths: Iterable[str]) -> DataFrame:
        schema = concat_schemas(self.schema, columns(**{BATCH_ID: BIGINT}))
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return status_frame(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*schema.names)
