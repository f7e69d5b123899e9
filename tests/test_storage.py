"""Tests for table I/O, versioned tables and scratch storage."""

from __future__ import annotations

import gc
import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_executed_plan,
    create_df,
    get_file_mtimes,
    collect_tuples,
)
from tillroll.sources import files, scratch, tables
from tillroll.sources.versioned import VersionedTable

KEY_VALUE_SCHEMA = "key int, value string"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        'say "hi", twice',
        "back\\slash\\",
        "two\nlines",
        "a\r\nb\rc",
        " padded ",
        "#🎁",
        None,
    ]
    df = create_df(
        spark, "text string, day date", [(text, date(987, 6, 5)) for text in texts]
    )
    path = str(tmp_path / "out")
    assert tables.write_csv(df, path) == len(texts)
    assert_same_table(tables.read_csv(spark, path, df.schema), df)


def test_store_overwrites_all_partitions(spark, configure, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    path = str(tmp_path / "out")
    tables.store(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "old"), (2, "old")]), path, ["key"]
    )
    assert collect_tuples(
        tables.store(create_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]), path, ["key"])
    ) == [(2, "new")]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(tables.MissingInputError, match="'raw_customers' is missing"):
        tables.read_input(spark, str(tmp_path), "raw_customers")


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "marker")
    files.write_text_atomic(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, path, "second")
    assert files.read_text(spark, path) == "première"


class TestScratch:
    def test_uses_configured_shared_directory(self, spark):
        shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
        paths = scratch.materialize(spark.range(10)).inputFiles()
        assert paths and all(shared_dir in path for path in paths)

    def test_scope_deletes_intermediate_tables_and_keeps_result(self, spark):
        with scratch.scratch_scope(spark) as keep_result:
            intermediate_df = scratch.materialize(spark.range(10))
            result = keep_result(intermediate_df.filter("id < 3"))
        assert not any(
            files.exists(spark, path) for path in intermediate_df.inputFiles()
        )
        assert result.count() == 3

    def test_unreferenced_table_is_garbage_collected(self, spark):
        referenced_df = scratch.materialize(spark.range(10)).filter("id < 3")
        unreferenced_path = scratch.materialize(spark.range(10)).inputFiles()[0]
        for _ in range(20):
            gc.collect()
            spark._jvm.System.gc()
            scratch.materialize(spark.range(1))
            if not files.exists(spark, unreferenced_path):
                break
        assert not files.exists(spark, unreferenced_path) and referenced_df.count() == 3

    def test_cluster_requires_shared_directory(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
            scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


class TestVersionedTable:
    @pytest.mark.parametrize("bucket_by", [None, "key"])
    def test_all_versions_are_readable_after_compaction(
        self, spark, tmp_path, bucket_by
    ):
        table_dir = tmp_path / "the shop's 100%"
        table = VersionedTable(
            spark, table_dir, ["key"], max_layers=3, bucket_by=bucket_by
        )
        batches = [range(40), [1, 2], [2, 50], [3], [], range(30, 70), [50]]
        snapshots = [{}]
        for version, keys in enumerate(batches):
            rows = dict.fromkeys(keys, f"batch {version}")
            assert (
                table.upsert(create_df(spark, KEY_VALUE_SCHEMA, rows.items()))
                == version
            )
            snapshots.append(snapshots[-1] | rows)
        for version, snapshot in enumerate(snapshots[1:]):
            assert_same_rows(collect_tuples(table.read(version)), snapshot.items())

        versions = [0, 2, 6]
        expected = [
            (*row, version)
            for version in versions
            for row in snapshots[version + 1].items()
        ]
        assert_same_rows(collect_tuples(table.read_versions(versions)), expected)

    def test_lookup_prunes_buckets_and_does_not_shuffle_table(
        self, spark, configure, tmp_path
    ):
        table = VersionedTable(spark, tmp_path, ["key"], bucket_by="key")
        table.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, [(key, "old") for key in range(5_000)])
        )
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(7, "new"), (9_000, "new")]))
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        configure({"spark.sql.shuffle.partitions": "13"})

        matched_df = table.read_matching(
            create_df(spark, "key int", [(7,), (7,), (8,)])
        )
        assert re.search(
            "SelectedBucketsCount: [12] out of 8", get_executed_plan(matched_df)
        )
        assert_same_rows(collect_tuples(matched_df), [(7, "new"), (8, "old")])

        lookup_keys = create_df(spark, "key int", zip(range(1, 10_000, 2)))
        plan = get_executed_plan(table.read_matching(lookup_keys, version=0))
        assert "Bucketed: true" in plan and plan.count("Exchange") == 1
        expected = [(key, "new" if key == 7 else "old") for key in range(1, 5_000, 2)]
        assert_same_rows(collect_tuples(table.read_matching(lookup_keys)), expected)

    def test_upsert_to_existing_version_is_noop(self, spark, tmp_path):
        table = VersionedTable(spark, tmp_path, ["key"])
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "first")]), version=0)
        original_mtimes = get_file_mtimes(tmp_path)
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "again")]), version=0)
        assert get_file_mtimes(tmp_path) == original_mtimes

    def test_replace_drops_keys_missing_from_new_data(self, spark, tmp_path):
        table = VersionedTable(spark, tmp_path, ["key"])
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
        table.replace(create_df(spark, KEY_VALUE_SCHEMA, [(2, "b")]))
        assert collect_tuples(table.read()) == [(2, "b")]

    def test_failed_write_is_not_visible_to_readers(self, spark, tmp_path):
        table = VersionedTable(spark, tmp_path, ["key"])
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "safe")]))
        value = F.when(F.col("id") == 99, F.raise_error("made-up failure")).otherwise(
            "half done"
        )
        failing_df = (
            spark.range(100).select(F.col("id").cast("int"), value).toDF("key", "value")
        )
        with pytest.raises(PySparkException, match="made-up failure"):
            table.upsert(failing_df)
        assert collect_tuples(table.read()) == [(1, "safe")]
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, "next")]))
        assert_same_rows(collect_tuples(table.read()), [(1, "safe"), (2, "next")])

    def test_reading_missing_version_raises(self, spark, tmp_path):
        with pytest.raises(LookupError, match="no version 0"):
            VersionedTable(spark, tmp_path, ["key"]).read()
