"""Run corpus pipeline stages in sequence, each reading the previous stage's materialized output."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.jobs import read_table
from tillroll.sources import files
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.tables import has_input, table_path, write_parquet

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_TABLES = ("documents", "labels", "benchmark")
# Completion marker, written last to a stage's directory. Holds a fingerprint of its input files.
_SOURCE_FILE = "_SOURCE"


def run_in_scratch(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Run the stages and return the final output. Intermediate outputs are deleted once unused."""
    docs = read_table(spark, data_dir)
    for _, stage in stages:
        with scratch_scope(spark) as keep_result:
            docs = keep_result(stage(spark, docs, data_dir))
    return docs


def run_into_folder(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    output_dir: str,
    resume: bool = False,
) -> DataFrame:
    """Write each stage's output to a subdirectory named after it, and return the final output.

    With ``resume``, skip completed stages whose input files are unchanged.
    """
    docs = read_table(spark, data_dir)
    input_paths = [
        table_path(data_dir, name)
        for name in _TABLES
        if has_input(spark, data_dir, name)
    ]
    fingerprint = _fingerprint_inputs(spark, "", input_paths)
    for name, stage in stages:
        path = files.join_path(output_dir, name)
        marker_path = files.join_path(path, _SOURCE_FILE)
        if (
            resume
            and files.exists(spark, marker_path)
            and files.read_text(spark, marker_path) == fingerprint
        ):
            log.info("stage %s reused", name)
        else:
            with scratch_scope(spark):
                row_count = write_parquet(stage(spark, docs, data_dir), path)
            files.write_text(spark, marker_path, fingerprint)
            log.info("stage %s ran: %d rows", name, row_count)
        docs = spark.read.parquet(path)
        fingerprint = _fingerprint_inputs(spark, fingerprint, [path])
    return docs


def _fingerprint_inputs(
    spark: SparkSession, upstream_fingerprint: str, paths: Sequence[str]
) -> str:
    file_listings = [files.list_files_recursive(spark, path) for path in paths]
    return hashlib.sha256(
        repr((upstream_fingerprint, file_listings)).encode()
    ).hexdigest()
