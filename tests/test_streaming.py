"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_shop
from tests.odd_shop import at
from tests.support import assert_same_table, run_sql, collect_tuples, write_rows
from tillroll import crosscheck
from tillroll.cleaning.feeds import FEEDS
from tillroll.streaming import jobs, micro_batches
from tillroll.streaming.micro_batches import Pace
from tillroll.streaming.orders import CleanOrders

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMS = {
    "valid_live_orders": (jobs.stream_clean_orders, "live_orders"),
    "enriched_live_sales": (jobs.stream_enrich_orders, "live_orders"),
    "live_daily_trend": (jobs.stream_daily_trend, "live_orders"),
    "live_customer_totals": (jobs.stream_customer_totals, "live_orders"),
    "weekly_leaders": (jobs.stream_top_products, "live_orders"),
    "hourly_quality": (jobs.stream_quality_monitor, "live_orders"),
    "corrected_category_totals": (jobs.stream_order_changes, "order_changes"),
    "takings_by_sent_day": (jobs.stream_takings_ticker, "live_orders"),
}


class IncrementalFileSource:
    """An ``odd_shop`` data directory in which one table is written incrementally, file by file."""

    def __init__(self, folder: Path, table: str) -> None:
        self.data_dir = str(folder)
        self._table = table
        self._files = 0
        for feed in FEEDS:
            name = feed.raw_table
            write_rows(folder / f"{name}.parquet", name, odd_shop.TABLES[name])
        (folder / f"{table}.parquet").mkdir()

    def deliver(self, *batches) -> None:
        for rows in batches:
            self._files += 1
            path = Path(
                self.data_dir, f"{self._table}.parquet", f"{self._files}.parquet"
            )
            write_rows(path, self._table, rows)


def make_crashing_runner(crash_batch_id: int):
    """Return a stream runner that fails after writing the given batch but before committing it."""

    def run_stream(stream, write_batch, *args, **kwargs):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == crash_batch_id:
                raise OSError("made-up crash")

        micro_batches.run_stream(stream, write_and_crash, *args, **kwargs)

    return run_stream


@pytest.mark.parametrize("statement", STREAMS)
def test_stream_matches_batch_despite_reordering_duplicates_and_crash(
    spark, odd_dir, tmp_path, monkeypatch, statement
):
    job, table = STREAMS[statement]
    rows = random.Random(9).sample(odd_shop.TABLES[table], len(odd_shop.TABLES[table]))
    source = IncrementalFileSource(tmp_path / "in", table)
    output_dir = str(tmp_path / "out")
    source.deliver(rows[0::3], rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(jobs, "run_stream", make_crashing_runner(1))
        job(spark, source.data_dir, output_dir, ONE_FILE_PER_BATCH)

    source.deliver([], rows[2::3])
    result = job(spark, source.data_dir, output_dir, ONE_FILE_PER_BATCH)
    assert_same_table(result, run_sql(odd_dir, crosscheck.statement(statement)))


@pytest.mark.parametrize("statement", STREAMS)
def test_stream_starts_with_empty_source_directory(spark, odd_dir, tmp_path, statement):
    job, table = STREAMS[statement]
    empty_overrides = {table: f"FROM '{odd_dir}/{table}.parquet' LIMIT 0"}
    expected = run_sql(
        odd_dir,
        crosscheck.expand_sql_dependencies(
            crosscheck.statement(statement), **empty_overrides
        ),
    )
    assert_same_table(
        job(spark, IncrementalFileSource(tmp_path, table).data_dir), expected
    )


def test_invalid_order_is_quarantined_once_with_reasons(spark, tmp_path):
    invalid_order = ("L1", "", "P1", 0, 0.0, "2025-01-01", at(1, 1))
    source = IncrementalFileSource(tmp_path / "in", "live_orders")
    output_dir = str(tmp_path / "out")
    source.deliver([invalid_order, invalid_order], [invalid_order])
    assert jobs.stream_clean_orders(
        spark, source.data_dir, output_dir, ONE_FILE_PER_BATCH
    ).isEmpty()
    quarantined_df = CleanOrders(spark, output_dir).quarantine.read().drop("batch_id")
    assert collect_tuples(quarantined_df) == [
        (*invalid_order, ["bad_quantity", "missing_customer"])
    ]


def test_ticker_counts_late_and_duplicate_messages_exactly_once(spark, tmp_path):
    def create_message(order_id, sent_at):
        return order_id, "C1", "P2", 1, 0.0, "2025-01-01", sent_at

    first = create_message("first", at(2, 1))
    newest = create_message("newest", at(2, 10))
    late = create_message("late", at(2, 1))
    very_late = create_message("very late", at(1, 1))
    source = IncrementalFileSource(tmp_path / "in", "live_orders")
    output_dir = str(tmp_path / "out")
    for batches in (
        [[first, first], [first, newest]],
        [[first, late, very_late], [very_late]],
    ):
        source.deliver(*batches)
        daily_revenue = jobs.stream_takings_ticker(spark, source.data_dir, output_dir)
    counts = {row.sent_day: row.order_count for row in daily_revenue.collect()}
    assert counts == {at(1, 1).date(): 1, at(2, 1).date(): 2, at(2, 10).date(): 1}
