"""Test each feed's cleaning rules against hand-computed results."""

from __future__ import annotations

import random
from datetime import date

import pytest

from tests import odd_shop
from tests.support import assert_same_rows, assert_same_table, create_df, collect_tuples
from tillroll.cleaning.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed


def clean_raw_rows(spark, feed: Feed, rows):
    return feed.clean(create_df(spark, feed.raw_schema.toDDL(), rows))


def test_cleans_customers(spark):
    rows = [row for row in odd_shop.CUSTOMERS if not (row[0] or "").startswith("T")]
    assert_same_rows(
        collect_tuples(clean_raw_rows(spark, CUSTOMERS, rows)),
        [
            ("C1", "Ann O'neil-smith", "Austin", "Texas", date(2020, 1, 5)),
            ("C2", 'Bob "b\\" Ray,\njr.', "Unknown", "Nc", date(2021, 2, 28)),
            ("C3", "", "Unknown", "", date(1, 1, 1)),
            ("C4", "Élise Öz\tvon Зима", "", "Unknown", date(2024, 2, 29)),
            ("C7", "Named After All", "Reno", "New  York", date(2020, 1, 1)),
            ("c1", "Lower Case Id", "Reno", "Nev", date(9999, 12, 31)),
        ],
    )


def test_cleans_products(spark):
    assert_same_rows(
        collect_tuples(clean_raw_rows(spark, PRODUCTS, odd_shop.PRODUCTS)),
        [
            ("P1", "Hi-fi Amp", "Audio & Gadgets", 1.005),
            ("P2", "Unknown Product", "Audio & Gadgets", 10.0),
            ("P3", "", None, 19.99),
            ("P4", "Crêpe Pan 🎁", "", 0.05),
            ("P5", "Twin", "Toys", 7.5),
            ("P10", "Never Sold", None, 4.0),
            ("P11", "Only Given Away", "Gifts", 12.0),
            ("P12", "Fine Grained", "Toys", 0.1234567),
        ],
    )


def test_cleans_orders(spark):
    rows = [
        ("no discount", "C", "P", 1, None, "2024-01-01"),
        ("nan discount", "C", "P", 1, odd_shop.NAN, "2024-01-01"),
        ("giveaway", " c ", "P", 1, 1.0, "2024-01-01"),
        ("too generous", "C", "P", 1, 1.01, "2024-01-01"),
        ("nothing ordered", "C", "P", 0, 0.0, "2024-01-01"),
        ("no customer", "", "P", 1, 0.0, "2024-01-01"),
        ("no such day", "C", "P", 1, 0.0, "2024-06-31"),
    ]
    assert_same_rows(
        collect_tuples(clean_raw_rows(spark, ORDERS, rows)),
        [
            ("no discount", "C", "P", 1, 0.0, date(2024, 1, 1)),
            ("nan discount", "C", "P", 1, 0.0, date(2024, 1, 1)),
            ("giveaway", " c ", "P", 1, 1.0, date(2024, 1, 1)),
        ],
    )


def test_id_is_dropped_when_deduplication_selects_invalid_row(spark):
    rows = [
        ("O", "C", "P", 5, 0.0, "2024-01-01"),
        ("O", "C", "P", -1, 0.0, "2024-01-01"),
    ]
    assert clean_raw_rows(spark, ORDERS, rows).isEmpty()


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_cleaning_is_independent_of_row_order_and_duplicates(spark, feed):
    rows = odd_shop.TABLES[feed.raw_table]
    shuffled_rows = random.Random(0).sample(rows * 3, len(rows) * 3)
    assert_same_table(
        clean_raw_rows(spark, feed, shuffled_rows), clean_raw_rows(spark, feed, rows)
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_output_matches_declared_clean_schema(spark, feed):
    assert (
        clean_raw_rows(spark, feed, []).schema.simpleString()
        == feed.clean_schema.simpleString()
    )
