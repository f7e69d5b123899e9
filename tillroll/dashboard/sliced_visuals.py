"""Chart data for the trend, product and customer pages, computed for all saved selections at once.

Each query scans the sales once. A selection without sales produces no rows. Window functions run
on aggregated data, with one row per selection and month or category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.dashboard.breakdowns import BIN_WIDTH, bin_buyers_by_order_count
from tillroll.dashboard.slicers import aggregate_by_slicer
from tillroll.dashboard.trends import day_name, aggregate_by_weekday
from tillroll.functions.dates import to_month_index, year_month
from tillroll.functions.money import dollars, mean_dollars, percent
from tillroll.shop import Shop, summed_measures


def daily_trend(shop: Shop, slicers: DataFrame) -> DataFrame:
    """Return revenue, order count and average order value for each day with sales."""
    return aggregate_by_slicer(shop, slicers, "order_date").select(
        "slicer_id",
        "order_date",
        dollars("cents").alias("daily_revenue"),
        F.col("orders").alias("daily_orders"),
        mean_dollars("cents", "orders").alias("avg_daily_order_value"),
    )


def monthly_trend(shop: Shop, slicers: DataFrame) -> DataFrame:
    """Return growth, waterfall and trailing-twelve-month data for each month with sales.

    Growth is relative to the previous calendar month, or 0 if that month has no revenue in the
    selection. Revenue change is relative to the previous month with sales. The trailing twelve
    months end at the selection's latest month.
    """
    revenue_change, growth, in_last_twelve = _monthly_trend_columns("slicer_id")
    cumulative_window = Window.partitionBy("slicer_id").orderBy(
        to_month_index("month_start")
    )
    return aggregate_by_slicer(shop, slicers, "month_start").select(
        "slicer_id",
        year_month("month_start").alias("year_month"),
        dollars("cents").alias("monthly_revenue"),
        F.col("orders").alias("order_count"),
        growth.alias("growth_pct"),
        revenue_change.alias("revenue_change"),
        dollars(F.sum("cents").over(cumulative_window)).alias("cumulative_revenue"),
        in_last_twelve.alias("in_last_twelve_months"),
    )


def trend_page(shop: Shop, slicers: DataFrame) -> DataFrame:
    """Roll up daily totals to one row per ``day``, ``weekday`` and ``month`` with sales.

    Only month rows have revenue change, growth and ``in_last_twelve``; see :func:`monthly_trend`.
    """
    periods = {
        "day": F.col("order_date").cast("string"),
        "weekday": day_name(F.dayofweek("order_date")),
        "month_start": F.trunc("order_date", "month"),
    }
    is_month = F.isnotnull("month_start")
    grain = (
        F.when(is_month, "month").when(F.isnotnull("day"), "day").otherwise("weekday")
    )
    revenue_change, growth, in_last_twelve = _monthly_trend_columns(
        "slicer_id", "day", "weekday"
    )
    return (
        aggregate_by_slicer(shop, slicers, "order_date")
        .withColumns(periods)
        .groupingSets([["slicer_id", name] for name in periods], "slicer_id", *periods)
        .agg(*summed_measures())
        .select(
            "slicer_id",
            grain.alias("grain"),
            F.coalesce("day", "weekday", year_month("month_start")).alias("period"),
            dollars("cents").alias("total_revenue"),
            F.col("orders").alias("order_count"),
            F.when(is_month, revenue_change).alias("revenue_change"),
            F.when(is_month, growth).alias("growth_pct"),
            F.when(is_month, in_last_twelve).alias("in_last_twelve"),
        )
    )


def weekdays(shop: Shop, slicers: DataFrame) -> DataFrame:
    """Return revenue and order count by day of the week, with weeks starting on Sunday."""
    return aggregate_by_weekday(
        aggregate_by_slicer(shop, slicers, "order_date"), "slicer_id"
    )


def categories(shop: Shop, slicers: DataFrame) -> DataFrame:
    """Return revenue, share of selection revenue, orders and units for each category with sales."""
    selection_total = F.sum("cents").over(Window.partitionBy("slicer_id"))
    return aggregate_by_slicer(shop, slicers, "category").select(
        "slicer_id",
        "category",
        dollars("cents").alias("total_revenue"),
        percent("cents", selection_total).alias("share_pct"),
        F.col("orders").alias("order_count"),
        F.col("units").alias("units_sold"),
    )


def order_count_bins(
    shop: Shop, slicers: DataFrame, width: int = BIN_WIDTH
) -> DataFrame:
    """Return a histogram of order counts per customer ID with sales in each selection."""
    return bin_buyers_by_order_count(
        aggregate_by_slicer(shop, slicers, "customer_id"), width, "slicer_id"
    )


def _monthly_trend_columns(*partition_keys: str) -> tuple[Column, Column, Column]:
    """Build revenue change, growth and trailing-twelve-month flag columns over monthly totals."""
    month_index = to_month_index("month_start")
    window = Window.partitionBy(*partition_keys)
    ordered_window = window.orderBy(month_index)
    prev_month_cents = F.sum("cents").over(ordered_window.rangeBetween(-1, -1))
    return (
        dollars(
            F.col("cents") - F.coalesce(F.lag("cents").over(ordered_window), F.lit(0))
        ),
        F.coalesce(
            percent(F.col("cents") - prev_month_cents, prev_month_cents), F.lit(0.0)
        ),
        F.max(month_index).over(window) - month_index < 12,
    )
