"""Tests for shuffle contents and per-task data volume in the sales jobs."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.odd_shop import at
from tests.support import (
    assert_same_table,
    get_executed_plan,
    create_df,
    get_shuffle_columns,
)
from tillroll.changes import jobs as changes
from tillroll.changes import monthly
from tillroll.changes.timeline import SalesTimeline
from tillroll.cleaning.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillroll.dashboard import jobs as dashboard
from tillroll.insights.baskets import find_frequent_pairs
from tillroll.kpis import reports
from tillroll.models import recommendations
from tillroll.operators.joins import lookup
from tillroll.shop import Shop, price_orders
from tillroll.sources.schemas import INPUT_TABLES

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def orders(spark):
    rows = [
        (f"O{n}", f"C{n % 7 * (n % 2)}", f"P{n % 23}", 1, 0.0, date(2024, n % 3 + 1, 1))
        for n in range(60)
    ]
    return create_df(spark, ORDERS.clean_schema.toDDL(), rows)


@pytest.fixture
def products(spark):
    rows = [(f"P{n}", "Pen", "Desk", n + 1.0) for n in range(23)]
    return create_df(spark, PRODUCTS.clean_schema.toDDL(), rows)


@pytest.fixture
def customers(spark):
    rows = [(f"C{n}", "Ann", "Reno", "Nevada", date(2020, 1, 1)) for n in range(6)]
    return create_df(spark, CUSTOMERS.clean_schema.toDDL(), rows)


def test_lookup_shuffles_no_extra_columns(configure, orders, products):
    configure(NO_BROADCAST_CONF)
    column_counts = map(
        len, get_shuffle_columns(lookup(orders, products, "product_id"))
    )
    assert sorted(column_counts) == [len(products.columns), len(orders.columns)]


def test_reports_on_materialized_subtotals_do_not_reshuffle_by_customer(
    spark, configure, orders, products, customers
):
    configure(NO_BROADCAST_CONF)
    inactive_df = create_df(
        spark, customers.schema.toDDL(), [("C9", "Bob", None, None, date(2021, 1, 1))]
    )
    shop = Shop(
        lambda: price_orders(orders, products),
        products,
        lambda: customers.union(inactive_df),
    )
    preaggregated_shop = shop.with_subtotals(["customer_id"])
    for report in (
        reports.revenue_by_state,
        reports.top_customers,
        reports.customer_spend,
        reports.customers_without_orders,
    ):
        assert "hashpartitioning(customer_id" not in get_executed_plan(
            report(preaggregated_shop)
        )
        assert_same_table(report(preaggregated_shop), report(shop))


def test_orders_as_of_groups_by_customer_and_month_across_versions(
    spark, odd_dir, tmp_path
):
    plan = get_executed_plan(changes.orders_as_of(spark, odd_dir, str(tmp_path)))
    grouping_keys = re.findall(r"Aggregate\(keys=\[([^]]*customer_id[^]]*)\]", plan)
    assert grouping_keys and all(keys.count("#") == 2 for keys in grouping_keys)


def test_recommendations_shuffle_by_customer_and_match_for_large_accounts(
    monkeypatch, orders, products, customers
):
    shop = Shop(lambda: price_orders(orders, products), products, lambda: customers)
    baseline_df = recommendations.build_recommendations(shop)
    assert not re.search(
        r"hashpartitioning\(customer_id#\d+, product_id", get_executed_plan(baseline_df)
    )
    monkeypatch.setattr(recommendations, "_ORDINARY_PRODUCTS", 3)
    assert_same_table(recommendations.build_recommendations(shop), baseline_df)


def test_product_totals_are_not_preaggregated_by_all_filter_columns(spark, odd_dir):
    plan = get_executed_plan(dashboard.sliced_top_products(spark, odd_dir))
    assert "REBALANCE" in plan and not re.search(
        r"keys=\[product_id[^]]*order_month", plan
    )


def test_timeline_computes_bucket_hash_after_shuffle(
    spark, monkeypatch, orders, products, tmp_path
):
    timeline = SalesTimeline(spark, str(tmp_path))
    shuffle_columns = []
    monkeypatch.setattr(
        timeline.versions,
        "upsert",
        lambda df, version: shuffle_columns.extend(get_shuffle_columns(df)),
    )
    timeline.load(price_orders(orders, products))
    assert shuffle_columns and not any(
        "customer_day" in columns for columns in shuffle_columns
    )


def test_bulk_account_detection_does_not_shuffle_basket_items(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    sales = spark.range(5_000).select(
        F.md5(F.col("id").cast("string")).alias("customer_id"),
        F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") % 9).cast("int")).alias(
            "order_date"
        ),
        (F.col("id") % 50).cast("string").alias("product_id"),
    )
    assert not any(
        set(sales.columns) <= columns
        for columns in get_shuffle_columns(find_frequent_pairs(sales))
    )


def test_refresh_compares_full_rows_only_for_changed_months(
    spark, monkeypatch, orders, products, tmp_path
):
    monthly_sales = monthly.MonthlySales(spark, str(tmp_path))
    joined_months = []
    monthly_sales.load(orders, products)

    def lookup_spy(facts, dimension, on, how):
        if how == "left_semi":
            joined_months.append({row.year_month for row in facts.collect()})
        return lookup(facts, dimension, on, how)

    monkeypatch.setattr(monthly, "lookup", lookup_spy)
    deletion = (1, at(1, 1), "delete", "O1", *[None] * 5)
    change_log = create_df(spark, INPUT_TABLES["order_changes"].toDDL(), [deletion])
    assert monthly_sales.refresh(change_log, products) == ["2024-02"]
    assert joined_months[-1] == {"2024-02"}


def test_customer_and_product_cards_are_not_preaggregated_by_all_filter_columns(
    spark, odd_dir
):
    plan = get_executed_plan(
        dashboard.sliced_customer_and_product_cards(spark, odd_dir)
    )
    assert "REBALANCE" in plan and not re.search(
        r"keys=\[customer_id[^]]*order_month", plan
    )
