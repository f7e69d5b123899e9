"""Tests for money arithmetic against Python's exact decimals and fractions."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df, collect_tuples, write_data_folder
from tillroll.functions import money
from tillroll.kpis import jobs as kpis

ORDER_SCHEMA = "quantity int, price double, discount double"


def round_half_away_from_zero(value: Fraction) -> int:
    return int(abs(value) + Fraction(1, 2)) * (-1 if value < 0 else 1)


def exact_cents(quantity: int, price: float, discount: float) -> int:
    amount = quantity * Fraction(repr(price)) * (1 - Fraction(repr(discount)))
    return round_half_away_from_zero(amount * 100)


@pytest.mark.parametrize(
    ("order", "cents"),
    [
        ((1, 1.005, 0.0), 101),
        ((1, 0.05, 0.5), 3),
        ((3, 19.99, 1.0), 0),
        ((1, 0.004999999999999999, 0.0), 0),
        ((1, 0.005, 5e-324), 0),
        ((1, 5e-324, 0.0), 0),
        ((2**31 - 1, 1499.99, 0.0), 322_120_399_566_353),
        ((2**31 - 1, 5e6, 0.0), 1_073_741_823_500_000_000),
        ((2**31 - 1, 50_000_000.01, 0.5), 5_368_709_118_573_741_824),
        ((3, 1e17, 0.25), 225 * 10**17),
        ((1, None, 0.0), None),
    ],
)
def test_order_cents_edge_cases(spark, order, cents):
    assert collect_tuples(
        create_df(spark, ORDER_SCHEMA, [order]).select(money.order_cents())
    ) == [(cents,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_large_amount_is_exact_and_out_of_range_amount_raises(
    spark, configure, tmp_path, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    data_dir = write_data_folder(
        tmp_path,
        raw_products=[("P1", "Planet", "Toys", 1e17), ("P2", "Amp", "Toys", 4096.0)],
        raw_orders=[
            (f"O{n}", "C", f"P{n}", 1, 0.0, f"2024-0{3 - n}-01") for n in (1, 2)
        ],
    )
    total = 1e17 + 4096
    assert collect_tuples(kpis.kpi_average_order_value(spark, data_dir)) == [
        (total / 2, total, 2)
    ]
    growth = kpis.kpi_monthly_growth(spark, data_dir).collect()[-1].growth_rate_pct
    assert growth == 1e19 / 4096 - 100
    assert spark.range(1).select(money.to_cents(F.lit(1e17))).first()[0] == 10**19
    with pytest.raises(PySparkException, match="dollars or more"):
        create_df(spark, ORDER_SCHEMA, [(2, 1e300, 0.0)]).select(
            money.order_cents()
        ).collect()


def test_order_cents_is_exact_for_low_and_high_precision_inputs(spark):
    rng = random.Random(1)
    orders = [
        (
            rng.choice([1, 2, 5, 14, rng.randrange(1, 2**31)]),
            round(rng.uniform(0.01, 2000), rng.choice([2, 3, 4, 5, 9, 17])),
            round(rng.random(), rng.choice([1, 2, 3, 4, 6, 17])),
        )
        for _ in range(20_000)
    ]
    actual = collect_tuples(
        create_df(spark, ORDER_SCHEMA, orders).select(money.order_cents())
    )
    assert actual == [(exact_cents(*order),) for order in orders]


def test_cents_round_trip_through_dollars(spark):
    amounts_df = spark.range(200_000).select(
        F.pmod(F.xxhash64("id"), 10**15).alias("cents")
    )
    assert amounts_df.filter(
        money.to_cents(money.dollars("cents")) != F.col("cents")
    ).isEmpty()


def test_mean_rounds_half_a_cent_up(spark):
    totals_df = create_df(
        spark, "cents bigint, n bigint", [(201, 2), (200, 3), (100, 3), (None, 0)]
    )
    means_df = totals_df.select(money.mean_dollars("cents", "n"))
    assert collect_tuples(means_df) == [(1.01,), (0.67,), (0.33,), (None,)]


def test_growth_rounds_halves_away_from_zero(spark):
    rng = random.Random(2)
    pairs = [(20_001, 20_000), (19_999, 20_000), (0, 7), (9 * 10**18, 10**18)]
    pairs += [(rng.randrange(10**7), rng.randrange(1, 10**7)) for _ in range(2_000)]
    months_df = create_df(
        spark, "now bigint, before bigint", [*pairs, (5, 0), (5, None)]
    )
    expected = [
        (
            round_half_away_from_zero(Fraction(current - previous, previous) * 10_000)
            / 100,
        )
        for current, previous in pairs
    ]
    actual = collect_tuples(months_df.select(money.rounded_growth_pct("now", "before")))
    assert actual == [*expected, (None,), (None,)]
