"""Tests for basket analysis, approximate aggregates and the sales extract against exact results."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    collect_tuples,
    write_data_folder,
)
from tillroll import crosscheck
from tillroll.insights import jobs
from tillroll.insights.baskets import generate_bulk_candidates, find_frequent_pairs
from tillroll.sources.tables import read_csv


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_sales(data_dir, sql):
    return collect_tuples(
        run_sql(data_dir, crosscheck.expand_sql_dependencies(f"-- uses: sales\n{sql}"))
    )


@pytest.mark.parametrize(
    ("min_supporters", "small_basket"),
    [(3, 100), (3, 20), (3, 4), (3, 1), (2, 4), (1, 4)],
)
def test_frequent_pairs_are_exact_for_any_bulk_threshold(
    spark, min_supporters, small_basket
):
    rng = random.Random(11)
    basket_sizes = {"guest": 35, "big 1": 15, "big 2": 12, "big 3": 12}
    basket_sizes |= {f"C{i}": rng.randint(1, 5) for i in range(25)}
    baskets = {
        (customer, date(2024, 1, day)): [f"P{rng.randrange(40)}" for _ in range(size)]
        for customer, size in basket_sizes.items()
        for day in (1, 2, 3)
    }
    buyers = defaultdict(set)
    supporters = defaultdict(set)
    for (customer, _), products in baskets.items():
        for product in products:
            buyers[product].add(customer)
        for pair in combinations(sorted(set(products)), 2):
            supporters[pair].add(customer)
    counts = [
        (a, b, len(pair_buyers), len(buyers[a]), len(buyers[b]))
        for (a, b), pair_buyers in supporters.items()
        if len(pair_buyers) >= min_supporters
    ]

    rows = [
        (*basket, product)
        for basket, products in baskets.items()
        for product in products
    ]
    sales_df = create_df(
        spark, "customer_id string, order_date date, product_id string", rows
    )
    assert_same_rows(
        collect_tuples(find_frequent_pairs(sales_df, min_supporters, small_basket)),
        [(*row, row[2] * len(basket_sizes) / (row[3] * row[4])) for row in counts],
    )


@pytest.mark.parametrize("sharing_a_day", ["A", "AB"])
def test_bulk_candidates_exclude_pairs_below_min_support(spark, sharing_a_day):
    first_day = date(2020, 1, 1)
    items = [
        (
            customer,
            first_day + timedelta(0 if customer in sharing_a_day else i),
            f"P{i}",
            largest_basket,
        )
        for customer, largest_basket in (("A", 1_000), ("B", 2_000), ("C", 3_000))
        for i in range(1_000)
    ]
    schema = (
        "customer_id string, order_date date, product_id string, largest_basket bigint"
    )
    assert generate_bulk_candidates(
        create_df(spark, schema, items), min_supporters=3, block_size=32
    ).isEmpty()


def test_customer_flow_balances_and_counts_churn_in_months_without_sales(
    spark, tmp_path
):
    purchases = [("A", 1), ("B", 1), ("A", 4), ("C", 4), ("C", 5)]
    data_dir = write_data_folder(
        tmp_path,
        raw_customers=[
            (customer, "Al", "Reno", "NV", "2020-01-01") for customer in "ABC"
        ],
        raw_products=[("P", "Amp", "Toys", 5.0)],
        raw_orders=[
            (f"{customer}{month}", customer, "P", 1, 0.0, f"2024-0{month}-15")
            for customer, month in purchases
        ],
    )
    assert sorted(collect_tuples(jobs.monthly_customer_flow(spark, data_dir))) == [
        ("2024-01", 2, 2, 0, 0, 0),
        ("2024-02", 0, 0, 0, 0, 2),
        ("2024-03", 0, 0, 0, 0, 0),
        ("2024-04", 2, 1, 0, 1, 0),
        ("2024-05", 1, 0, 1, 0, 1),
    ]


def test_approx_unique_customers_is_within_five_percent(spark, data_dir):
    exact = query_sales(
        data_dir,
        """SELECT state, year_month, count(*), count(DISTINCT customer_id) FROM sales
        WHERE state IS NOT NULL GROUP BY CUBE (state, year_month) HAVING count(*) > 0""",
    )
    estimates = collect_tuples(jobs.approx_unique_customers(spark, data_dir))
    assert_same_rows([row[:3] for row in estimates], [row[:3] for row in exact])
    buyer_counts = {row[:2]: row[3] for row in exact}
    assert all(
        row[3] == pytest.approx(buyer_counts[row[:2]], rel=0.05) for row in estimates
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT category, list(revenue ORDER BY revenue) FROM sales GROUP BY category"
    revenues = dict(query_sales(data_dir, sql))
    estimates = collect_tuples(jobs.approx_revenue_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(revenues)
    for category, percentile, count, estimate in estimates:
        values = revenues[category]
        tolerance = 0.001 * count + 1
        assert count == len(values) and estimate in values
        target_rank = percentile / 100 * count
        assert bisect_left(values, estimate) <= target_rank + tolerance
        assert bisect_right(values, estimate) >= target_rank - tolerance


def test_sales_extract_samples_source_rows_from_every_stratum(
    spark, data_dir, tmp_path
):
    columns = "order_id, order_date, customer_id, product_id, revenue"
    strata = defaultdict(set)
    sampled = defaultdict(set)
    for sale in query_sales(
        data_dir, f"SELECT category, order_year, {columns} FROM sales"
    ):
        strata[sale[:2]].add(sale[2:])
    extract_df = jobs.stratified_sales_sample(spark, data_dir, str(tmp_path))
    for sale in collect_tuples(extract_df):
        sampled[sale[:2]].add(sale[3:-1])

    assert sampled.keys() == strata.keys()
    for stratum, sales in strata.items():
        assert sampled[stratum] <= sales and len(sampled[stratum]) == math.ceil(
            len(sales) / 100
        )
    written_rows = read_csv(
        spark, str(tmp_path / "sales_extract"), extract_df.schema
    ).collect()
    assert len(written_rows) == sum(map(len, sampled.values()))
