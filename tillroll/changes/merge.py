"""Merge a change data capture (CDC) log into a feed's stored table.

Each log row is either a ``delete`` of a key or a full-row upsert. Changes are ordered by
``changed_at`` and then ``change_id``, regardless of arrival order. Upserts that fail the feed's
validation rules are dropped and have no effect.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cleaning.feeds import Feed
from tillroll.operators.joins import lookup
from tillroll.operators.selection import first_per_key
from tillroll.operators.sieve import split_by_keys
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.scratch import materialize, scratch_scope
from tillroll.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def get_valid_changes(feed: Feed, change_log: DataFrame) -> DataFrame:
    """Return valid changes with the feed's cleaned columns, sequence columns and ``is_deleted``."""
    normalized_df = feed.normalized(change_log).withColumn("is_deleted", _is_delete())
    valid_df = normalized_df.filter(
        F.isnotnull(feed.key) & (F.col("is_deleted") | feed.is_valid)
    )
    return feed.tidied(valid_df).select(
        *feed.columns, "changed_at", "change_id", "is_deleted"
    )


def get_latest_changes(
    feed: Feed, change_log: DataFrame, per_instant: bool = False
) -> DataFrame:
    """Return the latest valid change per key, or per key and ``changed_at`` if ``per_instant``."""
    keys = [feed.key, "changed_at"] if per_instant else [feed.key]
    latest_first = [F.desc("changed_at"), F.desc("change_id")]
    return first_per_key(get_valid_changes(feed, change_log), keys, latest_first)


def apply_change_log(
    feed: Feed, clean_df: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Apply a full change log to ``clean_df``, which may already include some of its changes.

    ``clean_df`` should be materialized: it is scanned twice so only candidate matches are shuffled.
    """
    changes = materialize(get_latest_changes(feed, change_log))
    candidates_df, bypassed_df = split_by_keys(clean_df, changes, feed.key)
    unchanged_df = lookup(
        candidates_df, changes.select(feed.key), feed.key, "left_anti"
    )
    upserted_df = changes.filter(~F.col("is_deleted")).select(*feed.columns)
    return bypassed_df.unionByName(unchanged_df).unionByName(upserted_df)


def to_baseline_changes(clean_df: DataFrame) -> DataFrame:
    """Convert cleaned rows to baseline changes with null ``changed_at`` and ``change_id``."""
    return clean_df.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("bigint"),
            "is_deleted": F.lit(False),
        }
    )


def _is_delete() -> Column:
    return F.col("change_type").eqNullSafe("delete")


class MergeReport(NamedTuple):
    """The version committed by a merge and the number of invalid upserts dropped."""

    version: int
    dropped_upserts: int


class FeedTable:
    """A versioned table for a feed, with one version per merge.

    Each row records the last change applied to it, and deletes leave tombstones. Late or duplicate
    changes therefore cannot overwrite a newer change or restore a deleted key.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed) -> None:
        self.feed = feed
        path = files.join_path(folder, feed.name)
        self.versions = VersionedTable(spark, path, [feed.key], bucket_by=feed.key)

    def load(self, clean_df: DataFrame) -> None:
        """Write the cleaned rows as version 0, unless the table already exists."""
        self.versions.upsert(to_baseline_changes(clean_df), version=0)

    def merge(
        self,
        change_log: DataFrame,
        version: int | None = None,
        source: str | None = None,
    ) -> MergeReport:
        """Commit a batch of changes as the next version, or as ``version`` if it does not exist.

        The report is also logged and written to ``_reports`` in the table directory.
        """
        key, spark = self.feed.key, self.versions.spark

        def commit_changes() -> int:
            with scratch_scope(spark):
                changes = materialize(get_latest_changes(self.feed, change_log))
                applied_df = self.versions.read_matching(changes).filter(
                    F.isnotnull("change_id")
                )
                applied_df = applied_df.select(
                    F.col(key).alias("applied_to"),
                    _change_sequence_key().alias("applied"),
                )
                is_stale = (F.col(key) == F.col("applied_to")) & (
                    _change_sequence_key() <= F.col("applied")
                )
                new_changes = changes.join(applied_df, is_stale, "left_anti")
                return self.versions.upsert(new_changes, version, source)

        report = MergeReport(
            *run_concurrently(spark, [commit_changes, self._dropped(change_log).count])
        )
        self._keep(report)
        return report

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted rows of a version (default: latest), with ``last_change_id``."""
        return self._existing(self.versions.read(version))

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Return the non-deleted rows of each given version, with a ``version`` column."""
        return self._existing(self.versions.read_versions(versions), "version")

    def difference(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows that a merge replaced or deleted, and the rows that it upserted."""
        upserted_df = self.versions.upserted_in(version)
        previous_df = self.versions.read_matching(upserted_df, version - 1)
        return self._existing(previous_df), self._existing(upserted_df)

    def _keep(self, report: MergeReport) -> None:
        path = files.join_path(
            self.versions.path, "_reports", f"{report.version:08d}.json"
        )
        files.write_text(self.versions.spark, path, json.dumps(report._asdict()))
        level = logging.WARNING if report.dropped_upserts else logging.INFO
        log.log(
            level,
            "%s: version %d stored, %d invalid upserts dropped",
            self.feed.name,
            *report,
        )

    def _existing(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        last_change = F.col("change_id").alias("last_change_id")
        return rows.filter(~F.col("is_deleted")).select(
            *self.feed.columns, last_change, *extra_columns
        )

    def _dropped(self, change_log: DataFrame) -> DataFrame:
        invalid_df = self.feed.normalized(change_log).filter(
            ~_is_delete() & ~self.feed.is_valid
        )
        return invalid_df.select("change_id").distinct()


def _change_sequence_key() -> Column:
    return F.struct("changed_at", "change_id")
