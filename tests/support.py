"""Helpers for building test datasets and comparing Spark results with DuckDB."""

from __future__ import annotations

import io
import math
import os
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.session import session_builder, status_frame
from tillroll.sources.schemas import INPUT_TABLES

# On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


def create_local_session(temp_dir: Path) -> SparkSession:
    """Create a local SparkSession with an unusual UTC offset to expose time zone dependencies."""
    session = (
        session_builder("tillroll-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(temp_dir))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_folder(name: str) -> str:
    """Return the path to a generated data folder, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    schema = to_arrow_schema(INPUT_TABLES[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to a data folder, leaving unspecified tables empty."""
    for table in INPUT_TABLES:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame, keeping NaN distinct from null and preserving timestamp instants."""
    return status_frame(spark, rows, schema)


def derive_data_folder(source_dir: str, folder: Path, **queries: str) -> str:
    """Copy a data folder, replacing the given tables with SQL query results over the source."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        result = run_sql(source_dir, queries.get(table, f"FROM {table}"))
        pq.write_table(result, folder / f"{table}.parquet")
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of every file under a folder, for detecting rewrites."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("\n+- == Initial Plan ==")[0]


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in a DataFrame's plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", buffer.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the input tables of a data folder as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with float tolerance capped below half a cent."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for ours, theirs in zip(actual, expected):
        assert len(ours) == len(theirs) and all(
            map(_values_match, ours, theirs)
        ), f"{ours} != {theirs}"
    assert len(actual) == len(expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        if math.isfinite(ours) and math.isfinite(theirs):
            is_close = math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-9)
            return is_close and abs(ours - theirs) < 0.005
        return repr(ours) == repr(theirs)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
    ]
