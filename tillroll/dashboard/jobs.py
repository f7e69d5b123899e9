"""Jobs that build dashboard tables from raw exports or the output directory of a batch run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.dashboard import breakdowns, sliced_visuals, slicers, trends
from tillroll.dashboard.pages import PUBLISHED_VISUAL_SCHEMA, publish_pages
from tillroll.dashboard.star import StarSchema, build_date_dimension
from tillroll.plans.warehouse import open_shop
from tillroll.session import status_frame
from tillroll.shop import Shop
from tillroll.sources import files
from tillroll.sources.scratch import output_folder
from tillroll.sources.tables import read_input, store


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
    months: Sequence[int] | None = None,
    states: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Write a CSV for every visual on the five dashboard pages and return the row counts.

    The year, month, state and category filters apply to all pages; an omitted one matches all rows.
    """
    shop = open_shop(spark, data_dir, for_many_reports=True)
    shop = slicers.filter_shop(shop, years, months, states, categories)
    published = publish_pages(shop, output_folder(spark, output_dir))
    return status_frame(spark, published, PUBLISHED_VISUAL_SCHEMA)


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact and dimension tables and return their denormalized join."""
    return _write_star_schema(spark, data_dir, output_dir).flattened()


def star_integrity_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the star schema and check that each of its relationships is many-to-one."""
    return _write_star_schema(spark, data_dir, output_dir).integrity()


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date from the first sale to the last, so charts include days without sales."""
    return build_date_dimension(open_shop(spark, data_dir).sales)


def executive_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered executive KPIs: revenue, orders, average order value and units."""
    return slicers.executive_cards(open_shop(spark, data_dir))


def sliced_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive KPI cards for each selection in ``saved_slicers``."""
    return slicers.cards(*_load_shop_and_slicers(spark, data_dir))


def sliced_customer_and_product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and product KPI cards for each selection in ``saved_slicers``."""
    return slicers.customer_and_product_cards(*_load_shop_and_slicers(spark, data_dir))


def sliced_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers for each selection in ``saved_slicers``."""
    return slicers.top_customers(*_load_shop_and_slicers(spark, data_dir))


def sliced_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for each selection in ``saved_slicers``."""
    return slicers.top_products(*_load_shop_and_slicers(spark, data_dir))


def sliced_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states for each selection in ``saved_slicers``."""
    return slicers.top_states(*_load_shop_and_slicers(spark, data_dir))


def sliced_sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales trends by day, weekday and month for each selection in ``saved_slicers``."""
    return sliced_visuals.trend_page(*_load_shop_and_slicers(spark, data_dir))


def sliced_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue trend for each selection in ``saved_slicers``."""
    return sliced_visuals.daily_trend(*_load_shop_and_slicers(spark, data_dir))


def sliced_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly growth, waterfall and trailing-twelve-month data for each saved selection."""
    return sliced_visuals.monthly_trend(*_load_shop_and_slicers(spark, data_dir))


def sliced_weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by day of the week for each selection in ``saved_slicers``."""
    return sliced_visuals.weekdays(*_load_shop_and_slicers(spark, data_dir))


def sliced_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, share and units by category for each selection in ``saved_slicers``."""
    return sliced_visuals.categories(*_load_shop_and_slicers(spark, data_dir))


def sliced_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the revenue and units KPIs by category for each saved selection."""
    output_columns = (
        "slicer_id",
        "category",
        "total_revenue",
        "units_sold",
        "share_pct",
    )
    breakdown = sliced_category_revenue(spark, data_dir).select(*output_columns)
    return breakdown.withColumnRenamed("units_sold", "total_units_sold")


def sliced_order_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of buyers by order count for each selection in ``saved_slicers``."""
    return sliced_visuals.order_count_bins(*_load_shop_and_slicers(spark, data_dir))


sliced_orders_per_customer_bins = sliced_order_bins


def sliced_state_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, buyers, orders and revenue by state for each saved selection."""
    return slicers.state_breakdown(*_load_shop_and_slicers(spark, data_dir))


def sliced_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer map's per-state metrics for each selection in ``saved_slicers``."""
    return sliced_state_breakdown(spark, data_dir).drop("order_count")


def sliced_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full revenue-by-state table for each selection in ``saved_slicers``."""
    return slicers.state_table(*_load_shop_and_slicers(spark, data_dir))


def slicer_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a cube of KPIs for every combination of single filter values."""
    path = files.join_path(output_folder(spark, output_dir), "slicer_totals")
    return store(slicers.build_filter_cube(open_shop(spark, data_dir)), path)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue share per year and across all years."""
    return breakdowns.category_shares(open_shop(spark, data_dir))


def orders_per_customer_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of buyers by order count: 1 to 5, 6 to 10, and so on."""
    return breakdowns.order_count_bins(open_shop(spark, data_dir))


def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, buyer count and revenue by state for the customer map."""
    return breakdowns.customers_per_state(open_shop(spark, data_dir))


def top_orders_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten orders by revenue in each category, including ties."""
    return breakdowns.largest_orders(open_shop(spark, data_dir))


def last_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue trend for the twelve months ending with the latest sale."""
    return trends.latest_months(open_shop(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by day of the week."""
    return trends.by_weekday(open_shop(spark, data_dir))


def revenue_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue changes for the waterfall chart."""
    return trends.waterfall(open_shop(spark, data_dir))


def calendar_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's month-over-month growth, relative to the previous calendar month."""
    return trends.calendar_growth(open_shop(spark, data_dir))


def period_comparison_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each KPI for the latest month with the previous month."""
    return trends.latest_month_cards(open_shop(spark, data_dir))


def rolling_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day and 28-day, year-to-date and prior-year revenue per category."""
    return trends.rolling_by_category(open_shop(spark, data_dir))


def _write_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> StarSchema:
    return StarSchema.store(
        open_shop(spark, data_dir), output_folder(spark, output_dir)
    )


def _load_shop_and_slicers(
    spark: SparkSession, data_dir: str
) -> tuple[Shop, DataFrame]:
    return open_shop(spark, data_dir), read_input(spark, data_dir, "saved_slicers")
