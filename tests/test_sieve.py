"""Tests that key pre-filtering lets most rows bypass a shuffle, with no false negatives."""

from __future__ import annotations

from datetime import date

import pytest

from tests.odd_shop import at
from tests.support import assert_same_rows, assert_same_table, create_df, collect_tuples
from tillroll.changes import merge
from tillroll.cleaning.feeds import ORDERS
from tillroll.operators import sieve
from tillroll.operators.joins import lookup
from tillroll.sources.schemas import INPUT_TABLES


@pytest.mark.parametrize(
    "word_bits", [0, 2, sieve.WORD_BITS], ids=["full", "crowded", "roomy"]
)
def test_filter_has_no_false_negatives_at_any_saturation(spark, monkeypatch, word_bits):
    monkeypatch.setattr(sieve, "WORD_BITS", word_bits)
    duplicates = [(None,), ("",), *((f"K{n}",) for n in range(80))]
    df = create_df(
        spark,
        "id string",
        [*duplicates, *duplicates, *((f"single {n}",) for n in range(400))],
    )
    for candidates_df, bypassed_df in (
        sieve.split_by_duplicate_keys(df, "id"),
        sieve.split_by_keys(df, create_df(spark, "id string", duplicates), "id"),
    ):
        assert not set(duplicates) & set(collect_tuples(bypassed_df))
        assert_same_table(candidates_df.unionByName(bypassed_df), df)


def test_only_candidate_rows_are_joined_with_change_log(spark, monkeypatch):
    existing_rows = [
        (f"O{n}", "C1", "P1", 1, 0.0, date(2024, 1, 1)) for n in range(200)
    ]
    change_rows = [
        (1, at(1, 1), "delete", "O0", *[None] * 5),
        (2, at(1, 1), "upsert", "O1", "C2", "P1", 5, 0.0, "2024-01-02"),
    ]
    joined_keys = []

    def lookup_spy(facts, *args):
        joined_keys.extend(collect_tuples(facts.select("order_id")))
        return lookup(facts, *args)

    monkeypatch.setattr(merge, "lookup", lookup_spy)
    result = merge.apply_change_log(
        ORDERS,
        create_df(spark, ORDERS.clean_schema.toDDL(), existing_rows),
        create_df(spark, INPUT_TABLES["order_changes"].toDDL(), change_rows),
    )
    assert_same_rows(
        collect_tuples(result),
        [("O1", "C2", "P1", 5, 0.0, date(2024, 1, 2)), *existing_rows[2:]],
    )
    assert sorted(joined_keys) == [("O0",), ("O1",)]
