"""Tests for quarantine, duplicate customer detection, heavy hitters and defect injection."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests import odd_shop
from tests.support import (
    assert_same_rows,
    assert_same_table,
    create_df,
    collect_tuples,
    write_data_folder,
)
from tillroll.cleaning.feeds import FEEDS, ORDERS
from tillroll.quality import jobs
from tillroll.quality.duplicates import find_duplicate_groups
from tillroll.quality.heavy_keys import find_heavy_hitters
from tillroll.quality.rules import rejected_rows, rule_report
from tillroll.sources.tables import read_input


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_quarantined_and_valid_rows_reconcile_with_raw_feed(spark, odd_dir, feed):
    raw_df = read_input(spark, odd_dir, feed.raw_table)
    rejected = Counter(
        map(repr, collect_tuples(rejected_rows(feed, raw_df).drop("reasons")))
    )
    valid_rows = []
    for row in odd_shop.TABLES[feed.raw_table]:
        rejected[repr(row)] -= 1
        if rejected[repr(row)] < 0:
            valid_rows.append(row)
    assert not +rejected
    clean_table = feed.clean(raw_df).toArrow()
    assert len(valid_rows) == len(clean_table)
    assert_same_table(
        feed.clean(create_df(spark, feed.raw_schema.toDDL(), valid_rows)), clean_table
    )


def test_rule_report_includes_custom_rules(spark, odd_dir):
    raw_df = read_input(spark, odd_dir, ORDERS.raw_table)
    report_df = rule_report(ORDERS, raw_df, {"huge_order": F.col("quantity") > 1_000})
    assert report_df.filter("rule = 'huge_order'").first().failed_rows == 2


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_duplicate_groups_match_pairwise_comparison(spark):
    rng = random.Random(10)
    customers = [
        (
            f"C{i:03}",
            "".join(rng.choices("aBbé🎁 ", k=rng.randint(1, 6))),
            rng.choice(["Reno", "RENO", "Elko", "Unknown", ""]),
            "Nevada",
        )
        for i in range(500)
    ]
    customers_with_city = [
        customer for customer in customers if customer[2] not in ("Unknown", "")
    ]
    groups = {customer[0]: frozenset([customer[0]]) for customer in customers_with_city}
    for (a, name_a, city_a, _), (b, name_b, city_b, _) in combinations(
        customers_with_city, 2
    ):
        if city_a.lower() == city_b.lower() and is_one_edit_apart(
            name_a.lower(), name_b.lower()
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))

    schema = "customer_id string, customer_name string, city string, state string"
    assert_same_rows(
        collect_tuples(find_duplicate_groups(create_df(spark, schema, customers))),
        [
            (customer, min(group), len(group))
            for customer, group in groups.items()
            if len(group) > 1
        ],
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, bucket = 400_000, F.col("id") % 1_000
    key = (
        F.when(bucket < 330, "a third")
        .when(bucket < 335, "just heavy")
        .when(bucket < 337, "light")
        .when(bucket < 400, "")
        .when(bucket >= 450, F.col("id").cast("string"))
    )
    df = spark.range(num_rows, numPartitions=6).select(key.alias("key"))
    heavy_hitters = {
        row.key_value: row for row in find_heavy_hitters(df, ["key"]).collect()
    }
    assert heavy_hitters.keys() == {"a third", "just heavy"}
    for name, exact_count in (("a third", 132_000), ("just heavy", 2_000)):
        assert heavy_hitters[name].total_rows == num_rows
        assert abs(heavy_hitters[name].approx_rows - exact_count) <= 0.0025 * num_rows


def test_heavy_hitter_counts_are_exact_for_small_feed(spark, odd_dir, empty_dir):
    expected = [
        (column, key, count, len(odd_shop.ORDERS))
        for position, column in ((1, "customer_id"), (2, "product_id"))
        for key, count in Counter(row[position] for row in odd_shop.ORDERS).items()
        if key
    ]
    assert_same_rows(collect_tuples(jobs.approx_heavy_keys(spark, odd_dir)), expected)
    assert jobs.approx_heavy_keys(spark, empty_dir).isEmpty()


class TestPlantedDefects:
    @pytest.fixture
    def planted(self, spark, sample_dir, tmp_path):
        report = jobs.inject_feed_defects(spark, sample_dir, str(tmp_path)).collect()
        return {(row.feed, row.defect): row for row in report}

    def test_defects_are_injected_at_expected_rates(self, planted):
        rates = {
            "customers": [3, 2, 2, 10, 5, 5, 1.4, 3],
            "products": [2.5, 3, 8, 4, 1.9, 3],
            "orders": [2, 2, 2, 5, 0.3, 0.2, 2.5],
        }
        for feed, percents in rates.items():
            rows = [row for row in planted.values() if row.feed == feed]
            for row, percent in zip(rows, percents, strict=True):
                expected = row.clean_rows * percent / 100
                assert abs(row.rows_hit - expected) <= 3 + 5 * math.sqrt(expected), row

    def test_reconciliation_counts_match_injected_defects(
        self, spark, planted, tmp_path
    ):
        injected = {
            defect: row.rows_hit
            for (feed, defect), row in planted.items()
            if feed == "orders"
        }
        outcomes = jobs.order_row_reconciliation(spark, str(tmp_path)).collect()
        detected = {row.outcome: row.row_count for row in outcomes}
        assert detected["exact_repeat"] == injected["duplicate"]
        assert (
            detected["bad_quantity"]
            == injected["null_quantity"] + injected["bad_quantity"]
        )
        assert 0 < detected["bad_discount"] <= injected["bad_discount"]
        assert detected["conflicting_repeat"] == detected["bad_date"] == 0

    def test_injection_is_deterministic_for_edge_cases(
        self, spark, configure, odd_dir, tmp_path
    ):
        first_dir = str(tmp_path / "first")
        second_dir = str(tmp_path / "second")
        jobs.inject_feed_defects(spark, odd_dir, first_dir)
        configure({"spark.sql.shuffle.partitions": "3"})
        jobs.inject_feed_defects(spark, odd_dir, second_dir)
        for feed in FEEDS:
            dfs = (
                read_input(spark, folder, feed.raw_table)
                for folder in (first_dir, second_dir)
            )
            assert_same_table(*dfs)

    def test_empty_feeds_report_zero_counts(self, spark, empty_dir):
        report = jobs.inject_feed_defects(spark, empty_dir).collect()
        assert [(row.clean_rows, row.rows_hit) for row in report] == [(0, 0)] * 21


def test_repairable_references_include_rejected_and_absent_ids(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        raw_products=[("P1", "Amp", "Toys", 5.0), ("p1", "Amp", "Toys", None)],
        raw_orders=[
            (f"O{product_id}", "C", product_id, 1, 0.0, "2024-01-01")
            for product_id in ("p1", " P1", "P9")
        ],
    )
    assert sorted(collect_tuples(jobs.repairable_references(spark, data_dir))) == [
        ("product", " P1", "absent", "P1", 1, 1),
        ("product", "p1", "rejected", "P1", 1, 1),
    ]
