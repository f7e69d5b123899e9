"""Read and write whole tables as Parquet and CSV."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import shuffle_partitions
from tillroll.sources import files
from tillroll.sources.schemas import INPUT_TABLES

MONTH_PARTITION_COLUMNS = ("order_year", "order_month")

# Completion marker containing the row count, written last to the table directory.
ROW_COUNT_FILE = "_ROW_COUNT"

# RFC 4180, as spreadsheets and BI tools expect: quotes are doubled and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingInputError(FileNotFoundError):
    """Raised when a required input feed or table does not exist."""

    def __init__(self, name: str, location: str) -> None:
        super().__init__(f"input '{name}' is missing: not found at {location}")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name`` in ``data_dir``; it may be a file or a directory."""
    return files.join_path(data_dir, f"{name}.parquet")


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether input table ``name`` exists in ``data_dir``."""
    return files.exists(spark, table_path(data_dir, name))


def require_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's path, raising :class:`MissingInputError` if it does not exist."""
    if not has_input(spark, data_dir, name):
        raise MissingInputError(name, table_path(data_dir, name))
    return table_path(data_dir, name)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(
        require_input_path(spark, data_dir, name)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with all columns, including partition columns, in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    delta_encoded: Sequence[str] = (),
) -> int:
    """Overwrite a table with Snappy-compressed Parquet and return the number of rows written.

    Disable ``rebalance`` if the data is already clustered by the partition columns. Use
    ``delta_encoded`` for ID and integer columns with too many values for dictionary encoding.
    """
    observed_df, observation = _observe_row_count(
        cluster_by_partition(df, partition_by) if rebalance else df
    )
    (
        observed_df.write.mode("overwrite")
        .options(compression="snappy", partitionOverwriteMode="static")
        .options(**delta_encoding_options(delta_encoded))
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return _finalize_write(df.sparkSession, path, observation)


def delta_encoding_options(column_names: Sequence[str]) -> dict[str, object]:
    """Return the Parquet writer options that enable delta encoding for the given columns.

    Parquet v2 delta-encodes string and integer columns when dictionary encoding is disabled.
    """
    if not column_names:
        return {}
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": False for name in column_names
    }
    return {"parquet.writer.version": "v2", **dictionary_options}


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table with :func:`write_parquet` and read it back."""
    write_parquet(df, path, partition_by)
    return read_parquet(df.sparkSession, path, df.schema)


def cluster_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    Rebalancing produces one file per small partition and splits skewed partitions across tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, path: str, key: str, num_buckets: int
) -> None:
    """Write Parquet hash-bucketed by ``key``, with one file per task and bucket."""
    location = files.qualify_path(spark, path)
    with _temp_external_table(spark) as name:
        writer.bucketBy(num_buckets, key).saveAsTable(
            name, format="parquet", path=location
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_bucketed`.

    Joining or grouping by ``key`` does not shuffle the table, and filters on it prune buckets.
    Spark gets the bucket spec only from the catalog, but the scan outlives the temporary entry.
    """
    with _temp_external_table(spark) as name:
        location = (
            files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY (`{key}`) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def get_bucket_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at Spark's bucket limit."""
    max_buckets = int(
        df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return min(shuffle_partitions(df), max_buckets)


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with CSV output and return the number of records written.

    Every part file has a header, and sort order is preserved across parts in file name order.
    """
    observed_df, observation = _observe_row_count(df)
    observed_df.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)
    return _finalize_write(df.sparkSession, path, observation)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch or malformed record."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its data files."""
    name = f"tillroll_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _finalize_write(spark: SparkSession, path: str, observation: Observation) -> int:
    row_count = observation.get["rows"]
    files.write_text(spark, files.join_path(path, ROW_COUNT_FILE), str(row_count))
    return row_count


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Count rows in the write stage, where Spark does not double-count retried tasks."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation
