"""Tests that sliced windows match native Spark windows for any choice of slice boundaries."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    get_executed_plan,
    create_df,
    collect_tuples,
)
from tillroll.operators.sliced_window import (
    MAX_SLICES,
    SAMPLES_PER_SLICE,
    SlicedWindow,
    lead,
    last_non_null,
    lag,
    running_total,
)
from tillroll.sources.scratch import materialize

BOUNDARY_SAMPLERS = {
    "a cut after every row": lambda df: df.withColumn(
        "copy", F.explode(F.lit([0] * 8))
    ),
    "many cuts": lambda df: df,
    "few cuts": lambda df: df.sample(0.1, seed=1),
    "cuts that are no rows": lambda df: df.withColumn(
        "amount", F.col("amount") * 3 - 20
    ),
    "no cuts": lambda df: df.limit(0),
}


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: two large groups (one null-keyed) and many small ones; half the amounts tie."""
    rng = random.Random(3)
    values = [
        (
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(40)}"]),
            rng.choice([7, rng.randrange(30)]),
            f"id {rng.random()}",
            rng.choice([None, None, None, rng.randrange(100)]),
        )
        for _ in range(600)
    ]
    schema = "team string, amount bigint, id string, note bigint"
    return materialize(create_df(spark, schema, [*values, ("hot", 7, None, 1)]))


@pytest.mark.parametrize("groups", [["team"], []], ids=["grouped", "ungrouped"])
@pytest.mark.parametrize("sample", BOUNDARY_SAMPLERS)
def test_lag_lead_running_total_and_last_non_null_match_native_window(
    rows, sample, groups
):
    window = Window.partitionBy(*groups).orderBy("amount", "id")
    expected = rows.withColumns(
        {
            "before": F.lag("note").over(window),
            "after": F.lead("note").over(window),
            "total": F.sum("amount").over(window),
            "latest": F.last("note", ignorenulls=True).over(window),
        }
    )
    actual = SlicedWindow(
        BOUNDARY_SAMPLERS[sample](rows), groups, ["amount", "id"]
    ).with_columns(
        rows,
        before=lag("note"),
        after=lead("note"),
        total=running_total("amount"),
        latest=last_non_null("note"),
    )
    assert_same_table(actual, expected)
    assert "NestedLoop" not in get_executed_plan(actual)


@pytest.mark.parametrize("sample", BOUNDARY_SAMPLERS)
def test_ranks_match_native_window_when_ties_span_slices(rows, sample):
    by_amount = Window.partitionBy("team").orderBy("amount")
    expected = rows.withColumns(
        {
            "rank": F.rank().over(by_amount).cast("bigint"),
            "dense": F.dense_rank().over(by_amount).cast("bigint"),
            "number": F.row_number()
            .over(by_amount.orderBy("amount", "id"))
            .cast("bigint"),
        }
    )
    window = SlicedWindow(BOUNDARY_SAMPLERS[sample](rows), ["team"], ["amount", "id"])
    assert_same_table(window.with_ranks(rows, "rank", "dense", "number"), expected)


def test_each_task_ranks_contiguous_range_of_large_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(2_000).withColumn("amount", F.col("id") * 37 % 500)
    ranked_df = SlicedWindow(df, [], ["amount", "id"]).with_ranks(
        df, "rank", "dense", "number"
    )
    row_number_by_id = dict(collect_tuples(ranked_df.select("id", "number")))
    assert len(ranked_df.inputFiles()) > 4
    for path in ranked_df.inputFiles():
        row_numbers = [
            row_number_by_id[key]
            for (key,) in collect_tuples(spark.read.parquet(path).select("id"))
        ]
        assert max(row_numbers) - min(row_numbers) + 1 == len(row_numbers) < 2_000 / 4


def test_dimension_joins_to_every_slice_without_extra_shuffle(spark, configure, rows):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    teams = [
        ("hot", "red"),
        ("cold 1", "blue"),
        ("absent", "green"),
        (None, "never matches"),
    ]
    dimension = create_df(spark, "team string, colour string", teams)
    previous_note = F.lag("note").over(Window.partitionBy("team").orderBy("id"))
    expected = rows.withColumn("before", previous_note).join(dimension, "team", "left")
    window = SlicedWindow(rows, ["team"], ["id"])
    actual = window.with_columns(rows, dimension, before=lag("note"))
    assert_same_table(actual, expected)
    assert get_executed_plan(actual).count("Exchange hashpartitioning(_spread") == 2


def test_supports_maximum_slice_count(spark):
    window = SlicedWindow(spark.range(MAX_SLICES * SAMPLES_PER_SLICE), [], ["id"])
    df = spark.range(0, 1_000_000, 100_000)
    expected = df.withColumn("before", F.lag("id").over(Window.orderBy("id")))
    assert_same_table(window.with_columns(df, before=lag("id")), expected)


def test_oversized_sample_is_rejected_before_broadcast(rows, monkeypatch):
    monkeypatch.setattr("tillroll.operators.sliced_window.MAX_SLICES", 4)
    with pytest.raises(ValueError, match="too many cut points"):
        SlicedWindow(rows, ["team"], ["id"])


def test_skewed_group_is_distributed_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    account = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 10_000)
    df = materialize(spark.range(400_000).withColumn("account", account))
    window = SlicedWindow.over(df, ["account"], ["id"])
    result = window.with_columns(df, before=lag("id"))
    partition_counts = (
        result.groupBy(F.spark_partition_id()).agg(F.count("before")).collect()
    )
    assert max(count for _, count in partition_counts) < 400_000 / 4


def test_intermediate_ranks_are_delta_encoded(rows):
    window = SlicedWindow(rows, ["team"], ["amount", "id"])
    ranked_df = window.with_ranks(rows, "rank", "dense", "number")
    column_metadata = (
        pq.read_metadata(max(ranked_df.inputFiles())).row_group(0).to_dict()["columns"]
    )
    encodings = {
        column["path_in_schema"]: column["encodings"] for column in column_metadata
    }
    assert all(
        "DELTA_BINARY_PACKED" in encodings[name]
        for name in ("_rank", "_dense", "_number")
    )
