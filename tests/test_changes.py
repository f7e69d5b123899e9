"""Tests for incremental table updates: batched, out-of-order, replayed and failed changes."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import odd_shop
from tests.odd_shop import at
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_executed_plan,
    create_df,
    run_sql,
    get_file_mtimes,
    collect_tuples,
    write_data_folder,
)
from tillroll import crosscheck
from tillroll.changes import jobs
from tillroll.changes.merge import FeedTable
from tillroll.changes.monthly import MonthlySales
from tillroll.changes.timeline import SalesTimeline
from tillroll.cleaning.feeds import FEEDS, ORDERS, PRODUCTS
from tillroll.cleaning.jobs import clean_feed
from tillroll.sources.schemas import INPUT_TABLES


def create_change_log(spark, feed, rows):
    return create_df(spark, INPUT_TABLES[feed.change_table].toDDL(), rows)


def load_feed_table(spark, data_dir, folder, feed):
    table = FeedTable(spark, str(folder), feed)
    table.load(clean_feed(spark, data_dir, feed))
    return table


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path, feed):
    table = load_feed_table(spark, odd_dir, tmp_path, feed)
    rows = odd_shop.TABLES[feed.change_table]
    rows = random.Random(7).sample(rows, len(rows))
    for batch in (rows[0::3], rows[1::3], rows[2::3], rows[0::2]):
        table.merge(create_change_log(spark, feed, batch))
    assert_same_table(
        table.read(), run_sql(odd_dir, crosscheck.statement(f"merged_{feed.name}"))
    )
    assert_same_table(
        table.read(0).drop("last_change_id"), clean_feed(spark, odd_dir, feed)
    )


def test_duplicate_invalid_upserts_are_counted_once(spark, odd_dir, tmp_path):
    table = load_feed_table(spark, odd_dir, tmp_path, PRODUCTS)
    report = table.merge(
        create_change_log(spark, PRODUCTS, odd_shop.PRODUCT_CHANGES * 2)
    )
    assert (report.version, report.dropped_upserts) == (1, 1)
    (report_path,) = (tmp_path / "products" / "_reports").glob("*.json")
    assert json.loads(report_path.read_text()) == {"version": 1, "dropped_upserts": 1}


def test_failed_merge_leaves_table_unchanged(spark, odd_dir, tmp_path):
    table = load_feed_table(spark, odd_dir, tmp_path, PRODUCTS)
    before = table.read().toArrow()
    change_log = spark.read.parquet(f"{odd_dir}/{PRODUCTS.change_table}.parquet")
    failing_expr = F.when(
        F.col("change_id") == 6, F.raise_error("made-up failure")
    ).otherwise("Amp")
    with pytest.raises(PySparkException, match="made-up failure"):
        table.merge(change_log.withColumn("product_name", failing_expr))
    assert_same_table(table.read(), before)


def test_refresh_rewrites_only_changed_month_partitions(spark, tmp_path):
    orders = [
        (f"O{month}", "C", "P", 1, 0.0, date(2024, month, 1)) for month in range(1, 5)
    ]
    products = create_df(spark, "product_id string, price double", [("P", 10.0)])
    change_log = create_change_log(
        spark,
        ORDERS,
        [
            (1, at(1, 1), "upsert", "O1", "C", "P", 1, None, "2024-01-01"),
            (2, at(1, 1), "upsert", "O2", "someone else", "P", 1, 0.0, "2024-02-01"),
            (3, at(1, 1), "upsert", "O3", "C", "P", 2, 0.0, "2024-05-01"),
        ],
    )
    monthly = MonthlySales(spark, str(tmp_path))
    monthly.load(create_df(spark, ORDERS.clean_schema.toDDL(), orders), products)

    assert monthly.refresh(change_log, products) == ["2024-02", "2024-03", "2024-05"]
    rewritten = sorted(
        path.name for path in (tmp_path / "sales" / "revision=1").glob("year_*")
    )
    assert rewritten == ["year_month=2024-02", "year_month=2024-05"]
    assert sorted(row.order_id for row in monthly.sales().collect()) == [
        "O1",
        "O2",
        "O3",
        "O4",
    ]
    assert_same_rows(
        collect_tuples(monthly.restatement(since=0)),
        [
            ("2024-01", 1, 1, 10.0, 10.0, False),
            ("2024-02", 1, 1, 10.0, 10.0, True),
            ("2024-03", 1, 0, 10.0, 0.0, True),
            ("2024-04", 1, 1, 10.0, 10.0, False),
            ("2024-05", 0, 1, 0.0, 20.0, True),
        ],
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert monthly.refresh(change_log, products) == []
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_incremental_append_matches_full_load(spark, tmp_path):
    rng = random.Random(8)
    sales = [
        (
            f"O{number}",
            rng.choice("AAAB"),
            "P",
            1,
            0.0,
            date(2024, 1, rng.randint(1, 9)),
            number,
        )
        for number in range(60)
    ]
    schema = f"{ORDERS.clean_schema.toDDL()}, revenue double"
    incremental, full_load = (
        SalesTimeline(spark, str(tmp_path / name)) for name in ("parts", "once")
    )
    full_load.load(create_df(spark, schema, sales))
    incremental.load(create_df(spark, schema, sales[:40]))
    for batch in (sales[35:50], sales[50:]):
        incremental.append(create_df(spark, schema, batch))
    assert_same_table(
        *(
            timeline.versions.read().drop("added_in")
            for timeline in (incremental, full_load)
        )
    )


def test_append_new_orders_is_idempotent(spark, odd_dir, tmp_path):
    assert not jobs.append_new_orders(spark, odd_dir, str(tmp_path)).isEmpty()
    assert jobs.append_new_orders(spark, odd_dir, str(tmp_path)).isEmpty()


def test_append_reads_only_adjacent_order_dates(spark, tmp_path, monkeypatch):
    def make_sale(order_id, day):
        return order_id, "guest", "P", 1, 0.0, date(2024, 1, day), float(day)

    schema = f"{ORDERS.clean_schema.toDDL()}, revenue double"
    timeline = SalesTimeline(spark, str(tmp_path))
    read_order_ids = []
    timeline.load(
        create_df(spark, schema, [make_sale(f"O{day}", day) for day in range(1, 31, 3)])
    )

    def spy_read_matching(keys, read_matching=timeline.versions.read_matching):
        read_order_ids.extend(row.order_id for row in read_matching(keys).collect())
        return read_matching(keys)

    monkeypatch.setattr(timeline.versions, "read_matching", spy_read_matching)
    written_df = timeline.append(create_df(spark, schema, [make_sale("late", 12)]))
    assert sorted(read_order_ids) == ["O10", "O13"]
    assert_same_rows(
        collect_tuples(
            written_df.select("order_id", "prev_order_revenue", "next_order_revenue")
        ),
        [("O10", 7.0, 12.0), ("late", 10.0, 13.0), ("O13", 12.0, 16.0)],
    )


def test_orders_as_of_applies_new_changes_unless_period_is_closed(
    spark, configure, tmp_path
):
    def run(*timestamps):
        change_log = [
            (
                change_id,
                changed_at,
                "upsert",
                f"N{change_id}",
                "C",
                "P",
                1,
                0.0,
                "2024-01-01",
            )
            for change_id, changed_at in enumerate(timestamps)
        ]
        raw_orders = [("O", "C", "P", 1, 0.0, "2024-01-01")]
        data_dir = write_data_folder(
            tmp_path / "in", raw_orders=raw_orders, order_changes=change_log
        )
        return jobs.orders_as_of(spark, data_dir, str(tmp_path / "out"))

    def get_order_counts(df):
        return [row.order_count for row in sorted(df.collect())]

    configure({"spark.sql.maxMetadataStringLength": "1000"})
    initial_df = run(at(1, 5), at(3, 5))
    assert get_executed_plan(initial_df).count("rows-00000000") == 1
    assert get_order_counts(initial_df) == [1, 2, 2, 3]
    assert get_order_counts(run(at(1, 5), at(3, 5), at(3, 6))) == [1, 2, 2, 4]
    with pytest.raises(jobs.ClosedPeriodError, match="version 2"):
        run(at(1, 5), at(3, 5), at(3, 6), at(2, 5))
