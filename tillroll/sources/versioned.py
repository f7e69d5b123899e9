"""A keyed Parquet table that supports upserts and time travel to earlier versions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.joins import lookup
from tillroll.operators.selection import first_per_key
from tillroll.session import status_frame
from tillroll.sources import files
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import (
    get_bucket_count,
    read_bucketed,
    read_parquet,
    write_bucketed,
    write_parquet,
)

MAX_DELTA_LAYERS = 12

# Maximum number of values to push down as an IN filter. More would hit nearly every bucket anyway.
_MAX_FILTER_VALUES = 500


class VersionedTable:
    """A merge-on-read table with one row per key, versioned from 0. Upsert keys must be non-null.

    An upsert writes only its own rows to a new directory, followed by a small commit file listing
    the directories ("layers") of the new version. Its cost therefore scales with the size of the
    change, not of the table. Committed files are immutable: partial writes from an interrupted job
    are invisible to readers, and earlier versions never change. Only one writer may run at a time.

    For large tables, set ``bucket_by`` to a column whose value never changes for a key. The base
    layer and compacted layers are then bucketed and sorted by that column, for use by
    :meth:`read_matching`. If ``schema`` is given, the table reads as empty before its first
    commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        max_layers: int = MAX_DELTA_LAYERS,
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self._schema = schema
        self._max_layers = max_layers
        self._bucket_by = bucket_by

    def has(self, version: int) -> bool:
        """Return whether the version has been committed."""
        return files.exists(self.spark, self._commit_path(version))

    def next_version(self) -> int:
        """Return the next version number, using exponential search to avoid listing all commits."""
        count, step = 0, 1
        while step:
            if self.has(count + step - 1):
                count, step = count + step, step * 2
            else:
                step //= 2
        return count

    def upsert(
        self, df: DataFrame, version: int | None = None, source: str | None = None
    ) -> int:
        """Upsert ``df`` by key and return the committed version number.

        Passing ``version`` makes the call idempotent: it is a no-op if that version already exists.
        ``source`` is lineage metadata describing where the rows came from.
        """
        return self._add_version(df, version, source, keep_other_keys=True)

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Like :meth:`upsert`, but the new version contains only the rows in ``df``."""
        return self._add_version(df, version, None, keep_other_keys=False)

    def source_of(self, version: int) -> str | None:
        """Return the ``source`` metadata recorded in a version's commit."""
        return self._commit(version).get("source")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the latest."""
        return self._read(version, lambda df: df)

    def read_matching(
        self, lookup_df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Read only the rows whose bucket column value appears in ``lookup_df``.

        Each layer is filtered before merging. Only the lookup values are shuffled or broadcast,
        never the bucketed layers. A small set of values is pushed down to prune buckets.
        """
        bucket_column = self._bucket_by
        values_df = materialize(lookup_df.select(bucket_column).distinct())
        filter_values = [value for (value,) in values_df.take(_MAX_FILTER_VALUES + 1)]
        if len(filter_values) <= _MAX_FILTER_VALUES:
            predicate = F.col(bucket_column).isin(filter_values)
            return self._read(version, lambda df: df.filter(predicate))
        return self._read(
            version, lambda df: df.join(values_df, bucket_column, "left_semi")
        )

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read several versions in a single scan. Valid only for upsert-only tables.

        Each row is returned once for every requested ``version`` in which it is current.
        """
        base_df = self.upserted_in(0)
        max_version = max(versions)
        intervals_df = base_df.withColumns(
            {"_from": F.lit(0), "_until": F.lit(None).cast("int")}
        )
        if max_version:
            delta_dfs = (
                self.upserted_in(v).withColumn("_from", F.lit(v))
                for v in range(1, max_version + 1)
            )
            changes_df = reduce(DataFrame.unionByName, delta_dfs)
            first_changes_df = changes_df.groupBy(*self.keys).agg(
                F.min("_from").alias("_until")
            )
            next_change = F.lead("_from").over(
                Window.partitionBy(*self.keys).orderBy("_from")
            )
            intervals_df = lookup(
                intervals_df.drop("_until"), first_changes_df, self.keys, "left"
            )
            intervals_df = intervals_df.unionByName(
                changes_df.withColumn("_until", next_change)
            )
        valid_versions = F.filter(
            F.lit(list(versions)),
            lambda v: (F.col("_from") <= v)
            & (v < F.coalesce("_until", F.lit(max_version + 1))),
        )
        return intervals_df.select(
            *base_df.columns, F.explode(valid_versions).alias("version")
        )

    def upserted_in(self, version: int) -> DataFrame:
        """Read only the rows inserted or updated by a version."""
        schema = StructType.fromJson(self._commit(version)["schema"])
        return read_parquet(
            self.spark, files.join_path(self.path, f"rows-{version:08d}"), schema
        )

    def _read(
        self, version: int | None, filter_layer: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        version = self.next_version() - 1 if version is None else version
        if version < 0 and self._schema:
            return status_frame(self.spark, [], self._schema)
        commit = self._commit(version)
        schema = StructType.fromJson(commit["schema"])
        layer_dfs = [
            filter_layer(self._read_layer(layer, schema)) for layer in commit["layers"]
        ]
        return self._overlay(layer_dfs).select(*schema.names)

    def _add_version(
        self,
        df: DataFrame,
        version: int | None,
        source: str | None,
        keep_other_keys: bool,
    ) -> int:
        version = self.next_version() if version is None else version
        if self.has(version):
            return version
        layers = (
            self._commit(version - 1)["layers"] if version and keep_other_keys else []
        )
        layers.append(self._write_layer(df, f"rows-{version:08d}", is_large=not layers))
        if len(layers) > self._max_layers:
            layers = self._compacted(layers, df.schema, f"compacted-{version:08d}")
        commit = {"schema": df.schema.jsonValue(), "layers": layers, "source": source}
        files.write_text_atomic(
            self.spark, self._commit_path(version), json.dumps(commit)
        )
        return version

    def _overlay(self, layer_dfs: list[DataFrame]) -> DataFrame:
        """Merge layers, keeping the latest row per key. The large base is only anti-joined."""
        base_df, *delta_dfs = layer_dfs
        if not delta_dfs:
            return base_df
        indexed_dfs = (
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(delta_dfs)
        )
        changes_df = reduce(DataFrame.unionByName, indexed_dfs)
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        if len(delta_dfs) > 1:
            changes_df = first_per_key(changes_df, self.keys, [F.desc("_layer")])
        return changes_df.drop("_layer").unionByName(unchanged_df)

    def _compacted(
        self, layers: list[dict], schema: StructType, layer_dir: str
    ) -> list[dict]:
        """Compact the deltas into one layer, including the base once they reach 25% of its rows."""
        base, *deltas = layers
        retained = (
            [base] if 4 * sum(layer["rows"] for layer in deltas) < base["rows"] else []
        )
        merged_df = self._overlay(
            [self._read_layer(layer, schema) for layer in layers[len(retained) :]]
        )
        return [*retained, self._write_layer(merged_df, layer_dir, is_large=True)]

    def _write_layer(self, df: DataFrame, layer_dir: str, is_large: bool) -> dict:
        path = files.join_path(self.path, layer_dir)
        bucket_column = self._bucket_by
        if not (is_large and bucket_column):
            return {"folder": layer_dir, "rows": write_parquet(df, path)}
        num_buckets = get_bucket_count(df)
        writer = (
            df.repartition(num_buckets, bucket_column)
            .write.mode("overwrite")
            .sortBy(bucket_column)
        )
        write_bucketed(self.spark, writer, path, bucket_column, num_buckets)
        row_count = read_parquet(self.spark, path, df.schema).count()
        return {"folder": layer_dir, "rows": row_count, "buckets": num_buckets}

    def _read_layer(self, layer: dict, schema: StructType) -> DataFrame:
        path = files.join_path(self.path, layer["folder"])
        if self._bucket_by and "buckets" in layer:
            return read_bucketed(
                self.spark, path, schema, self._bucket_by, layer["buckets"]
            )
        return read_parquet(self.spark, path, schema)

    def _commit(self, version: int) -> dict:
        if not self.has(version):
            raise LookupError(
                f"the table at {self.path} has no version {max(version, 0)}"
            )
        return json.loads(files.read_text(self.spark, self._commit_path(version)))

    def _commit_path(self, version: int) -> str:
        return files.join_path(self.path, "_commits", f"{version:08d}.json")
