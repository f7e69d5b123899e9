"""Working space in the folder that the cluster shares under ``spark.checkpoint.dir``.

A scratch table is removed when the :func:`scratch_scope` around it ends, or once no plan reads it
any more, and at the latest with the application.
"""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import partial
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillroll.sources import files
from tillroll.sources.tables import (
    get_bucket_count,
    delta_encoding_options,
    read_bucketed,
    write_bucketed,
)

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(eq=False)
class _ScratchTable:
    """A scratch table handle with a weak reference to the file index shared by all its scans."""

    remove: Callable[[], None]
    index: JavaObject


_lock = threading.Lock()
_local_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_tables: WeakKeyDictionary[SparkContext, set[_ScratchTable]] = WeakKeyDictionary()
_scope: ContextVar[list[_ScratchTable]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    If none is configured, a local session falls back to a temporary directory that is deleted on
    exit. On a cluster the missing setting is an error, because a temporary directory would be
    local to each node.
    """
    sc = spark.sparkContext
    if (
        directory := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return directory
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    with _lock:
        if sc not in _local_folders:
            directory = files.join_path(
                tempfile.gettempdir(), f"tillroll-{uuid.uuid4().hex}"
            )
            files.make_temporary_folder(spark, directory)
            _local_folders[sc] = directory
        return _local_folders[sc]


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared directory."""
    directory = str(output_dir) if output_dir else _new_scratch_path(spark, "output")
    log.info("output goes to %s", directory)
    return directory


def materialize(
    rows: DataFrame, compression: str = "snappy", delta_encoded: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics for downstream joins.
    """

    def write_and_read(writer: DataFrameWriter, path: str) -> DataFrame:
        writer.options(**delta_encoding_options(delta_encoded)).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return _create_scratch_table(rows, compression, write_and_read)


def materialize_in_buckets(
    rows: DataFrame, key: str, compression: str = "snappy"
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so grouping or joining by ``key`` never shuffles it.

    Each task writes one file per bucket it has rows for, so a task should hold only a few keys.
    """
    spark = rows.sparkSession
    num_buckets = get_bucket_count(rows)

    def write_and_read(writer: DataFrameWriter, path: str) -> DataFrame:
        write_bucketed(spark, writer, path, key, num_buckets)
        return read_bucketed(spark, path, rows.schema, key, num_buckets)

    return _create_scratch_table(rows, compression, write_and_read)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created in the block on exit; they must not be read afterwards.

    Yields a :func:`materialize` bound to the outer scope, for results that outlive the block.
    """
    scoped_tables: list[_ScratchTable] = []
    outer_context = copy_context()
    token = _scope.set(scoped_tables)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scope.reset(token)
        _release_tables(spark, scoped_tables.__contains__)


def _create_scratch_table(
    rows: DataFrame,
    compression: str,
    write_and_read: Callable[[DataFrameWriter, str], DataFrame],
) -> DataFrame:
    spark = rows.sparkSession
    _release_tables(spark, lambda table: table.index.refersTo(None))
    path = _new_scratch_path(spark, "scratch")
    cleanup = files.make_temporary_folder(spark, path)
    # Dictionary encoding costs more than it saves for a table that is read only a few times.
    writer = rows.write.mode("append").option("parquet.enable.dictionary", False)
    scan_df = write_and_read(writer.option("compression", compression), path)

    file_index = (
        scan_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
        .location()
    )
    table = _ScratchTable(cleanup, spark._jvm.java.lang.ref.WeakReference(file_index))
    with _lock:
        _tables.setdefault(spark.sparkContext, set()).add(table)
    _scope.get([]).append(table)
    return scan_df


def _release_tables(
    spark: SparkSession, should_release: Callable[[_ScratchTable], bool]
) -> None:
    with _lock:
        tables = _tables.get(spark.sparkContext, set())
        to_release = set(filter(should_release, tables))
        tables -= to_release
    for table in to_release:
        table.remove()


def _new_scratch_path(spark: SparkSession, purpose: str) -> str:
    return files.join_path(
        shared_folder(spark), f"tillroll-{purpose}-{uuid.uuid4().hex}"
    )
