"""Revenue trends over time.

All windows here run on aggregates whose row count is bounded by the date range rather than the
data volume, so a window over all months needs no partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.dates import to_month_index, year_month
from tillroll.functions.money import dollars, percent
from tillroll.kpis.reports import label_months
from tillroll.session import shuffle_partitions
from tillroll.shop import Shop, summed_measures
from tillroll.sources.scratch import materialize

# In the order of Spark's day numbers, 1 to 7.
DAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]
# 52 weeks, so that a day is compared with the same weekday.
DAYS_TO_LAST_YEAR = 364


def latest_months(shop: Shop, months: int = 12) -> DataFrame:
    """Return monthly revenue for the last ``months`` calendar months, up to the latest sale."""
    month_index = to_month_index("month_start")
    months_ago = (
        F.first(month_index).over(Window.orderBy(F.desc("month_start"))) - month_index
    )
    monthly_totals = shop.totals("month_start").withColumn("age", months_ago)
    return label_months(monthly_totals.filter(F.col("age") < months))


def by_weekday(shop: Shop) -> DataFrame:
    """Return revenue and orders for each day of the week, starting with Sunday."""
    return aggregate_by_weekday(shop.totals("order_date")).orderBy("order_dayofweek")


def day_name(day_of_week: Column) -> Column:
    """Return the English name of a day of the week; Sunday is 1."""
    return F.element_at(F.lit(DAY_NAMES), day_of_week)


def aggregate_by_weekday(daily_totals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate daily totals by the given keys and day of the week."""
    return (
        daily_totals.groupBy(*keys, F.dayofweek("order_date").alias("order_dayofweek"))
        .agg(*summed_measures())
        .select(
            *keys,
            "order_dayofweek",
            day_name(F.col("order_dayofweek")).alias("day_name"),
            dollars("cents").alias("total_revenue"),
            F.col("orders").alias("order_count"),
        )
    )


def waterfall(shop: Shop) -> DataFrame:
    """Return the revenue change between successive months with sales, and the running total."""
    previous_cents = F.coalesce(F.lag("cents").over(_month_window()), F.lit(0))
    return shop.totals("month_start").select(
        year_month("month_start").alias("year_month"),
        dollars(previous_cents).alias("start_level"),
        dollars(F.col("cents") - previous_cents).alias("revenue_change"),
        dollars("cents").alias("monthly_revenue"),
        dollars(F.sum("cents").over(_month_window())).alias("cumulative_revenue"),
    )


def calendar_growth(shop: Shop) -> DataFrame:
    """Return month-over-month growth; 0 if the previous calendar month had no revenue.

    Unlike the growth KPI, this does not skip over months without sales.
    """
    previous_cents = F.col("cents_before")
    return (
        shop.totals("month_start")
        .withColumn("cents_before", _previous_month_value("cents"))
        .select(
            year_month("month_start").alias("year_month"),
            dollars("cents").alias("monthly_revenue"),
            dollars(previous_cents).alias("prev_month_revenue"),
            F.coalesce(
                percent(F.col("cents") - previous_cents, previous_cents), F.lit(0.0)
            ).alias("growth_pct"),
        )
    )


def latest_month_cards(shop: Shop) -> DataFrame:
    """Compare the latest month's four executive cards with the previous calendar month."""
    previous_columns = {
        f"{name}_before": _previous_month_value(name)
        for name in ("cents", "orders", "units")
    }
    latest = (
        shop.totals("month_start")
        .withColumns(previous_columns)
        .orderBy(F.desc("month_start"))
        .limit(1)
    )

    def build_card(
        measure: str, current: Column, previous: Column, divisor: int = 1
    ) -> Column:
        previous = F.coalesce(previous, F.lit(0))
        return F.struct(
            F.lit(measure).alias("measure"),
            year_month("month_start").alias("year_month"),
            (current.cast("double") / divisor).alias("current_value"),
            (previous.cast("double") / divisor).alias("previous_value"),
            ((current - previous).cast("double") / divisor).alias("change_value"),
            percent(current - previous, previous).alias("change_pct"),
        )

    current_average = F.try_divide(dollars("cents"), "orders")
    previous_average = F.try_divide(dollars("cents_before"), "orders_before")
    cards = F.array(
        build_card("total_revenue", F.col("cents"), F.col("cents_before"), divisor=100),
        build_card("total_orders", F.col("orders"), F.col("orders_before")),
        build_card("total_units_sold", F.col("units"), F.col("units_before")),
        build_card("average_order_value", current_average, previous_average),
    )
    return latest.select(F.inline(cards))


def rolling_by_category(shop: Shop) -> DataFrame:
    """Return daily, rolling and YTD revenue per category for every day of the sales period."""
    epoch_day = F.unix_date("order_date")
    daily_totals = materialize(shop.totals("category", "order_date"))
    date_range = daily_totals.agg(
        F.sequence(F.min("order_date"), F.max("order_date"))
    ).scalar()
    date_spine = (
        daily_totals.select("category")
        .distinct()
        .repartition(shuffle_partitions(daily_totals), "category")
        .withColumn("period", date_range)
        .select(
            "category", F.explode("period").alias("order_date"), F.lit(0).alias("cents")
        )
    )
    gap_filled_totals = (
        date_spine.unionByName(daily_totals.select(*date_spine.columns))
        .groupBy("category", "order_date")
        .agg(F.sum("cents").alias("cents"))
    )
    daily_window = Window.partitionBy("category").orderBy(epoch_day)
    ytd_window = Window.partitionBy("category", F.year("order_date")).orderBy(epoch_day)
    return gap_filled_totals.select(
        "category",
        "order_date",
        dollars("cents").alias("daily_revenue"),
        dollars(F.sum("cents").over(daily_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        dollars(F.sum("cents").over(daily_window.rowsBetween(-27, 0))).alias(
            "revenue_28d"
        ),
        dollars(F.sum("cents").over(ytd_window)).alias("revenue_ytd"),
    ).withColumn(
        "revenue_28d_last_year",
        F.lag("revenue_28d", DAYS_TO_LAST_YEAR).over(daily_window),
    )


def _month_window() -> WindowSpec:
    return Window.orderBy("month_start")


def _previous_month_value(measure: str) -> Column:
    """Return a measure's total for the previous calendar month; null if that month has no sales."""
    return F.sum(measure).over(
        Window.orderBy(to_month_index("month_start")).rangeBetween(-1, -1)
    )
