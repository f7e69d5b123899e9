"""Tests for the generic operators against brute-force Python implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_executed_plan,
    create_df,
    collect_tuples,
)
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup, anti_join_large_table
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.repeat import repeat_rows
from tillroll.operators.sampling import stratified_sample
from tillroll.operators.selection import first_per_key, top_per_group


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *((node, node + 1) for node in range(300)),
        *((1_000, node) for node in range(1_001, 1_200)),
        *(
            (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400))
            for _ in range(200)
        ),
        *[(1, 0), (5_000, 5_000)],
    ]
    reachable = {}
    for a, b in edges:
        if a != b:
            merged = reachable.get(a, frozenset([a])) | reachable.get(b, frozenset([b]))
            reachable.update(dict.fromkeys(merged, merged))

    members = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(create_df(spark, "a int, b int", edges))
    ):
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, set(reachable.values()))
    )
    assert all(component in nodes for component, nodes in members.items())


def test_exact_quantiles(spark):
    rng = random.Random(5)
    groups = {
        "wide": [rng.randrange(-(10**15), 10**15) for _ in range(501)],
        "one band": [10**12 + rng.randrange(50) for _ in range(200)],
        "mostly zero": [0] * 90 + [1, -1],
        "single": [42],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    quantiles_df = exact_quantiles(
        create_df(spark, "name string, value bigint", rows), "name", "value", 5
    )
    assert_same_rows(
        collect_tuples(quantiles_df),
        [
            (name, quintile, sorted(values)[math.ceil(quintile * len(values) / 5) - 1])
            for name, values in groups.items()
            for quintile in range(1, 5)
        ],
    )


def test_repeat_rows_across_block_boundaries(spark):
    counts = [("none", 0), ("unknown", None), ("one", 1), ("a block", 4), (None, 11)]
    repeated_df = repeat_rows(
        create_df(spark, "name string, times int", counts), "times", block_rows=4
    )
    expected = [(name, i + 1) for name, times in counts for i in range(times or 0)]
    assert_same_rows(collect_tuples(repeated_df), expected)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1_000, numPartitions=4).withColumn("parity", F.col("id") % 2)
    top_df = top_per_group(df, ["parity"], [F.desc("id")], 2)
    assert_same_rows(
        collect_tuples(top_df), [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)]
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert "row_number(), 1, Partial" in get_executed_plan(
        first_per_key(df, ["parity"], ["id"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    fact_df = create_df(
        spark, "key string, fact int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    dim_df = create_df(
        spark, "key string, label string", [("a", "A"), ("c", "C"), (None, "?")]
    )
    assert_same_table(
        lookup(fact_df, dim_df, "key", how), fact_df.join(dim_df, "key", how)
    )


def test_lookup_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda key: F.col(key) % 2)
    assert_same_table(lookup(spark.range(10), spark.range(4), "id"), spark.range(4))


def test_lookup_allows_aqe_skew_join_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000).alias("key")
    )
    fact_df = spark.range(90_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("fact")
    )
    dim_df = spark.range(2_000).select((F.col("id") % 1_000).alias("key")).distinct()
    aggregated_df = lookup(fact_df, dim_df, "key").groupBy("key").agg(F.max("fact"))
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_anti_join_large_table_drops_existing_keys(spark):
    batch_df = spark.range(5, 15)
    table_df = spark.range(10)
    assert_same_table(
        anti_join_large_table(batch_df, table_df, "id"), spark.range(10, 15)
    )


class TestStratifiedSample:
    SIZES = {"large": 5_000, "exact": 200, "one over": 201, "tiny": 1, None: 37}

    @pytest.fixture
    def rows(self, spark):
        values = [
            (name, f"{name} {i}", i)
            for name, size in self.SIZES.items()
            for i in range(size)
        ]
        return create_df(spark, "stratum string, id string, place int", values)

    def test_sample_size_is_exact_and_weights_sum_to_stratum_size(self, rows):
        sampled = stratified_sample(rows, ["stratum"], "id", one_in=10).collect()
        assert len({row.id for row in sampled}) == len(sampled)
        for name, size in self.SIZES.items():
            stratum = [row for row in sampled if row.stratum == name]
            draw_numbers = sorted(row.draw_no for row in stratum)
            assert draw_numbers == list(range(1, math.ceil(size / 10) + 1))
            assert sum(row.weight for row in stratum) == pytest.approx(size)

    def test_samples_uniformly_within_stratum(self, rows):
        sample_df = stratified_sample(
            rows.filter("stratum = 'large'"), ["stratum"], "id", one_in=5
        )
        bucket_counts = Counter(row.place // 1_000 for row in sample_df.collect())
        assert all(150 < bucket_counts[bucket] < 250 for bucket in range(5))

    def test_sample_depends_on_seed_but_not_partitioning(self, configure, rows):
        baseline = stratified_sample(rows, ["stratum"], "id", 10).toArrow()
        configure({"spark.sql.shuffle.partitions": "3"})
        assert_same_table(
            stratified_sample(rows.repartition(5), ["stratum"], "id", 10), baseline
        )
        reseeded_df = stratified_sample(rows, ["stratum"], "id", 10, seed=1)
        assert set(collect_tuples(reseeded_df)) != set(collect_tuples(baseline))
