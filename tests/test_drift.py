"""Tests for drift between baseline and current sales, using hand-computed distances."""

from __future__ import annotations

from tests.support import assert_same_rows, create_df, collect_tuples
from tillroll.quality.drift import compute_drift

SCHEMA = "amount double, label string"


def compute_drift_report(spark, baseline, current):
    dfs = (create_df(spark, SCHEMA, rows) for rows in (baseline, current))
    return collect_tuples(compute_drift(*dfs, numbers=["amount"], texts=["label"]))


def test_numeric_drift_uses_ranks_and_categorical_drift_uses_proportions(spark):
    baseline = [(0.0, "a"), (2.0, "a"), (3.0, None), (4.0, "b")]
    current = [(-0.0, ""), (1.0, None)]
    assert_same_rows(
        compute_drift_report(spark, baseline, current),
        [("amount", 4, 2, 0.75, 1), ("label", 4, 2, 0.75, 1)],
    )


def test_identical_distributions_have_exactly_zero_distance(spark):
    rows = [(0.1, "a"), (0.2, "b"), (0.3, "c")]
    expected = [("amount", 21, 3, 0, 0), ("label", 21, 3, 0, 0)]
    assert sorted(compute_drift_report(spark, rows * 7, rows)) == expected


def test_empty_baseline_reports_null_distance_and_all_rows_unseen(spark):
    expected = [("amount", 0, 1, None, 1), ("label", 0, 1, None, 1)]
    assert_same_rows(compute_drift_report(spark, [], [(1.0, "a")]), expected)
