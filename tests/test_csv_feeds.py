"""Tests for reading CSV exports. All malformed lines are synthetic test data."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest

from tests.support import assert_same_rows, create_df, collect_tuples
from tillroll.sources.csv_feeds import parse_lines, read_feed_files
from tillroll.sources.exports import fingerprint_feeds, read_raw_feeds
from tillroll.sources.schemas import RAW_CUSTOMERS, RAW_PRODUCTS
from tillroll.sources.tables import MissingInputError

HEADER = "product_id,product_name,category,price"


def parse_csv_lines(spark, lines, schema):
    return collect_tuples(
        parse_lines(create_df(spark, "line_text string", zip(lines)), schema)
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_round_trips_stdlib_csv_output(spark, quoting):
    rng = random.Random(6)
    records = [
        ["".join(rng.choices('ab ,,""\\\t;#é🎁', k=rng.randrange(6))) for _ in range(5)]
        for _ in range(2_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    expected = [(*(field or None for field in record), False) for record in records]
    assert (
        parse_csv_lines(spark, buffer.getvalue().splitlines(), RAW_CUSTOMERS)
        == expected
    )


def test_flags_malformed_lines_and_keeps_parseable_fields(spark):
    cases = {
        "P,Amp,Toys, -1.50 ": ("P", "Amp", "Toys", -1.5, False),
        "P,Amp,Toys,": ("P", "Amp", "Toys", None, False),
        "P,Amp,Toys,1e3": ("P", "Amp", "Toys", None, True),
        "P,Amp,Toys,2,surplus": ("P", "Amp", "Toys", 2.0, True),
        "P,Amp": ("P", "Amp", None, None, True),
        'P,"Amp,Toys,2': (None, None, None, None, True),
        'P,12" Amp,Toys,2': (None, None, None, None, True),
    }
    assert parse_csv_lines(spark, [*cases, "", "  "], RAW_PRODUCTS) == list(
        cases.values()
    )


def test_reads_feed_from_mixed_csv_files(spark, tmp_path):
    folder = tmp_path / "exports [1]"
    (folder / "products").mkdir(parents=True)
    csv_with_bom = f"{HEADER}\r\nP1,Crêpe,Toys,1\r\n\r\n".encode("utf-8-sig")
    (folder / "products.csv").write_bytes(csv_with_bom)
    (folder / "products_2.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\nP2,B,Toys,2".encode())
    )
    (folder / "products" / "part.csv").write_text(
        f'{HEADER}\n#P3,"C,D",Toys,3\n{HEADER}\n'
    )
    (folder / "products_empty.csv").write_text("")
    (folder / "orders.csv").write_text("order_id\nO1\n")
    assert_same_rows(
        collect_tuples(read_feed_files(spark, str(folder), "products")),
        [
            ("P1", "Crêpe", "Toys", 1.0, False),
            ("P2", "B", "Toys", 2.0, False),
            ("#P3", "C,D", "Toys", 3.0, False),
            ("product_id", "product_name", "category", None, True),
        ],
    )


def test_blank_first_line_is_treated_as_header(spark, tmp_path):
    (tmp_path / "products.csv").write_text("\nP1,Amp,Toys,1\nP2,Amp,Toys,2\n")
    (tmp_path / "products_2.csv").write_bytes(
        " \r\n\r\nP3,Amp,Toys,3\r\n".encode("utf-8-sig")
    )
    (tmp_path / "products_3.csv").write_text(f"{HEADER}\n\nP4,Amp,Toys,4\n")
    expected = [
        (f"P{number}", "Amp", "Toys", float(number), False) for number in range(1, 5)
    ]
    assert_same_rows(
        collect_tuples(read_feed_files(spark, str(tmp_path), "products")), expected
    )


def test_fingerprint_detects_change_to_nested_file(spark, tmp_path):
    (tmp_path / "orders" / "2024").mkdir(parents=True)
    digests = set()
    for content in ("order_id\nO1\n", "order_id\nO1\nO2\n"):
        (tmp_path / "orders" / "2024" / "a.csv").write_text(content)
        digests |= {fingerprint_feeds(spark, str(tmp_path)) for _ in range(2)}
    assert len(digests) == 2


def test_large_file_is_split_across_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    lines = [f"P{number},Amp,Toys,{number}" for number in range(2_000)]
    (tmp_path / "products.csv").write_text("\n".join([HEADER, *lines]))
    products = read_feed_files(spark, str(tmp_path), "products")
    assert products.selectExpr("spark_partition_id()").distinct().count() > 8
    assert sorted(row.price for row in products.collect()) == list(range(2_000))


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    for feed in ("customers", "orders"):
        (tmp_path / f"{feed}.csv").write_text("header\n")
    with pytest.raises(MissingInputError, match="'products' is missing"):
        read_raw_feeds(spark, str(tmp_path))
