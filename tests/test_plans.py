"""Tests for the physical query plans, which determine how the jobs scale to large data."""

from __future__ import annotations

import re

import pytest

from tests.support import get_executed_plan
from tillroll.cleaning import jobs as cleaning
from tillroll.dashboard import jobs as dashboard
from tillroll.insights import jobs as insights
from tillroll.kpis import jobs as kpis
from tillroll.quality import jobs as quality
from tillroll.sources import jobs as sources

SINGLE_PASS_JOBS = [
    kpis.kpi_revenue_by_state,
    kpis.kpi_top_products,
    kpis.headline_figures,
    kpis.describe_measures,
    dashboard.sliced_cards,
    dashboard.sliced_customer_and_product_cards,
    dashboard.sliced_top_customers,
    dashboard.sliced_daily_trend,
    dashboard.sliced_monthly_trend,
    dashboard.sliced_weekday_revenue,
    dashboard.sliced_category_revenue,
    dashboard.sliced_orders_per_customer_bins,
    dashboard.sliced_customers_by_state,
    dashboard.sliced_revenue_by_state,
    dashboard.top_orders_per_category,
    dashboard.last_twelve_months,
    dashboard.period_comparison_cards,
    insights.cohort_retention,
    insights.approx_unique_customers,
    quality.quality_rule_report,
    quality.order_row_reconciliation,
    quality.orphan_references,
    quality.approx_heavy_keys,
]


def count_order_scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet \[[^]]*customer_id#\d+,product_id", plan))


@pytest.mark.parametrize("job", SINGLE_PASS_JOBS, ids=lambda job: job.__name__)
def test_job_scans_orders_once_and_requires_no_broadcast(
    spark, configure, small_dir, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(job(spark, small_dir))
    assert count_order_scans(plan) == 1
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_clean_orders_shuffles_once(spark, small_dir):
    assert (
        get_executed_plan(cleaning.clean_orders(spark, small_dir)).count("Exchange")
        == 1
    )


def test_line_parsing_avoids_shuffle_and_pushes_down_filters(
    spark, configure, small_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(sources.read_order_files(spark, small_dir))
    assert "Exchange" not in plan
    assert "EqualTo(feed,orders)" in plan and "GreaterThan(line_no,1)" in plan


def test_monthly_revenue_does_not_scan_customers(spark, small_dir):
    input_files = kpis.kpi_monthly_revenue(spark, small_dir).inputFiles()
    assert not any("raw_customers" in path for path in input_files)


def test_top_customers_avoids_global_sort(spark, small_dir):
    plan = get_executed_plan(kpis.kpi_top_customers(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_products_never_sold_uses_single_anti_join(spark, configure, small_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(kpis.kpi_products_never_sold(spark, small_dir))
    assert plan.count("Join") == 1 and "LeftAnti" in plan


def test_top_orders_applies_window_group_limit_before_shuffle(
    spark, configure, small_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(dashboard.top_orders_per_category(spark, small_dir))
    assert re.search(r"WindowGroupLimit \[category.* rank\(.*, 10, Partial", plan)
    assert plan.count("Join") == 2
