"""Tests for star schema integrity checks and the two ways to apply a filter selection."""

from __future__ import annotations

from datetime import date

from tests import odd_shop
from tests.support import assert_same_rows, create_df, collect_tuples
from tillroll.dashboard import jobs, slicers
from tillroll.dashboard.star import StarSchema
from tillroll.shop import Shop


def test_integrity_check_detects_orphan_and_duplicate_keys(spark):
    day = date(2024, 1, 1)
    facts = [
        ("known", "twice", day),
        ("unknown", "twice", day),
        ("unknown", "twice", day),
    ]
    star = StarSchema(
        create_df(
            spark, "customer_id string, product_id string, order_date date", facts
        ),
        create_df(spark, "customer_id string", [("known",), ("idle",)]),
        create_df(spark, "product_id string", [("twice",), ("twice",)]),
        create_df(spark, "order_date date", [(day,)]),
    )
    assert_same_rows(
        collect_tuples(star.integrity()),
        [
            ("dim_customers", 2, 0, 1, 2, 1, False),
            ("dim_products", 2, 1, 0, 0, 0, False),
            ("dim_date", 1, 0, 0, 0, 0, True),
        ],
    )


def test_build_star_schema_overwrites_existing_tables(
    spark, small_dir, empty_dir, tmp_path
):
    jobs.build_star_schema(spark, small_dir, str(tmp_path))
    jobs.build_star_schema(spark, empty_dir, str(tmp_path))
    for table in ("fact_orders", "dim_customers", "dim_products", "dim_date"):
        assert spark.read.parquet(str(tmp_path / table)).isEmpty()


def test_sliced_cards_match_applying_each_slicer_individually(spark, odd_dir):
    shop = Shop.from_raw(spark, odd_dir).materialized()
    expected = [
        (slicer_id, *cards)
        for slicer_id, _, *filters in odd_shop.SAVED_SLICERS
        for cards in collect_tuples(
            slicers.executive_cards(slicers.filter_shop(shop, *filters))
        )
    ]
    assert_same_rows(collect_tuples(jobs.sliced_cards(spark, odd_dir)), expected)
