"""Tests that orders held for a missing product do not depend on how the two streams interleave."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_shop import at
from tests.support import assert_same_rows, collect_tuples
from tests.test_streaming import (
    ONE_FILE_PER_BATCH,
    IncrementalFileSource,
    make_crashing_runner,
)
from tillroll.streaming import jobs


def order(order_id, product_id, sent_at, quantity=2):
    return order_id, "C1", product_id, quantity, 0.5, "2025-01-01", sent_at


def make_product_upsert(change_id, product_id, changed_at, price):
    return change_id, changed_at, "upsert", product_id, "Thing", "Toys", price


def make_product_delete(change_id, product_id, changed_at):
    return change_id, changed_at, "delete", product_id, None, None, None


# P2 exists in the product export; NEW and NEVER do not.
ORDERS = [
    order("early", "NEW", at(1, 1)),
    order("at the launch", "NEW", at(1, 10)),
    order("in the gap", "P2", at(2, 2)),
    order("before the gap", "P2", at(1, 31)),
    order("in vain", "NEVER", at(1, 5)),
    order("invalid", "NEVER", at(1, 5), quantity=0),
]
CHANGES = [
    make_product_upsert(1, "NEW", at(1, 10), 7.0),
    make_product_upsert(2, "NEW", at(1, 20), 9.0),
    make_product_delete(3, "P2", at(2, 1)),
    make_product_upsert(4, "P2", at(2, 5), 1.0),
    make_product_delete(5, "P2", at(2, 5)),
    make_product_upsert(6, "P2", at(2, 6), 0.0),
    make_product_upsert(7, "P2", at(3, 1), 3.0),
]
EXPECTED_HELD_ORDERS = [
    ("early", "NEW", at(1, 1), at(1, 10), 7.0, 7.0),
    ("in the gap", "P2", at(2, 2), at(3, 1), 3.0, 3.0),
    ("in vain", "NEVER", at(1, 5), None, None, None),
]


@pytest.fixture
def inboxes(tmp_path):
    return IncrementalFileSource(tmp_path / "in", "live_orders"), IncrementalFileSource(
        tmp_path / "in", "product_changes"
    )


def test_late_product_changes_hold_release_and_clear_earlier_orders(
    spark, inboxes, tmp_path
):
    (orders, changes), output_dir = inboxes, str(tmp_path / "out")
    orders.deliver(ORDERS)
    changes.deliver([CHANGES[1], CHANGES[3]])
    assert_same_rows(
        collect_tuples(jobs.stream_held_orders(spark, orders.data_dir, output_dir)),
        [
            ("early", "NEW", at(1, 1), at(1, 20), 9.0, 9.0),
            ("at the launch", "NEW", at(1, 10), at(1, 20), 9.0, 9.0),
            EXPECTED_HELD_ORDERS[2],
        ],
    )
    changes.deliver([CHANGES[0], CHANGES[2]], CHANGES[4:])
    held_df = jobs.stream_held_orders(
        spark, orders.data_dir, output_dir, ONE_FILE_PER_BATCH
    )
    assert_same_rows(collect_tuples(held_df), EXPECTED_HELD_ORDERS)


def test_result_is_unaffected_by_late_orders_duplicates_and_crash(
    spark, inboxes, tmp_path, monkeypatch
):
    (orders, changes), output_dir = inboxes, str(tmp_path / "out")
    changes.deliver(CHANGES, CHANGES[:3])
    orders.deliver([], ORDERS[:4])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(jobs, "run_stream", make_crashing_runner(1))
        jobs.stream_held_orders(spark, orders.data_dir, output_dir, ONE_FILE_PER_BATCH)

    orders.deliver(ORDERS + ORDERS)
    assert_same_rows(
        collect_tuples(jobs.stream_held_orders(spark, orders.data_dir, output_dir)),
        EXPECTED_HELD_ORDERS,
    )


def test_stream_starts_without_input_files(spark, inboxes):
    held_df = jobs.stream_held_orders(spark, inboxes[0].data_dir)
    assert held_df.isEmpty() and held_df.columns[-3:] == [
        "released_at",
        "price",
        "revenue",
    ]
