"""Read the three raw feeds from a data directory, in either Parquet or CSV format."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files
from tillroll.sources.csv_feeds import list_feed_files, read_feed_files
from tillroll.sources.schemas import RAW_FEEDS
from tillroll.sources.tables import has_input, read_input

RawFeeds = Mapping[str, DataFrame]
"""A shop's raw DataFrames, keyed by feed name."""


def read_raw_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the ``raw_<feed>`` table, falling back to CSV files with malformed lines included."""
    if has_input(spark, data_dir, f"raw_{feed}"):
        return read_input(spark, data_dir, f"raw_{feed}")
    return read_feed_files(spark, data_dir, feed).drop("is_malformed")


def read_raw_feeds(spark: SparkSession, data_dir: str) -> RawFeeds:
    """Read raw customers, products and orders, raising an error for the first missing feed."""
    return {feed: read_raw_feed(spark, data_dir, feed) for feed in RAW_FEEDS}


def fingerprint_feeds(spark: SparkSession, data_dir: str) -> str:
    """Hash the paths, sizes and modification times of all feed files for change detection."""
    entries = files.list_entries(spark, data_dir, "raw_*.parquet")
    entries += [
        entry for feed in RAW_FEEDS for entry in list_feed_files(spark, data_dir, feed)
    ]
    all_files = [
        file
        for entry in entries
        for file in files.list_files_recursive(spark, entry.path)
    ]
    return hashlib.sha256(repr(all_files).encode()).hexdigest()
