"""Export the five dashboard pages as one small CSV per visual.

The data is pre-aggregated because a desktop BI tool cannot load billions of orders.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.dashboard import breakdowns, slicers, trends
from tillroll.kpis import reports
from tillroll.session import run_concurrently
from tillroll.shop import Shop
from tillroll.sources import files
from tillroll.sources.tables import write_csv


class PublishedVisual(NamedTuple):
    """The export result for one visual."""

    page: str
    visual: str
    row_count: int


PUBLISHED_VISUAL_SCHEMA = "page string, visual string, row_count bigint"


def _top_states(shop: Shop, limit: int = reports.TOP_N) -> DataFrame:
    return reports.revenue_by_state(shop).limit(limit)


def _top_products_with_price(shop: Shop) -> DataFrame:
    prices = shop.products.select("product_id", F.col("price").alias("avg_price"))
    top_products = reports.top_products(shop).join(prices, "product_id")
    return top_products.orderBy(F.desc("total_revenue"), "product_id")


def _row_count(report: Callable[[Shop], DataFrame], shop: Shop) -> DataFrame:
    return report(shop).agg(F.count("*").alias(report.__name__))


PAGES: dict[str, dict[str, Callable[[Shop], DataFrame]]] = {
    "executive": {
        "cards": slicers.executive_cards,
        "latest_month_cards": trends.latest_month_cards,
        "revenue_by_category": reports.revenue_by_category,
        "top_states": _top_states,
        "last_twelve_months": trends.latest_months,
    },
    "trends": {
        "daily_revenue": reports.daily_trend,
        "monthly_growth": trends.calendar_growth,
        "weekdays": trends.by_weekday,
        "waterfall": trends.waterfall,
    },
    "customers": {
        "top_customers": reports.top_customers,
        "spend": reports.customer_spend,
        "without_orders": partial(_row_count, reports.customers_without_orders),
        "order_count_bins": breakdowns.order_count_bins,
        "by_state": breakdowns.customers_per_state,
    },
    "products": {
        "top_products": _top_products_with_price,
        "category_shares": breakdowns.category_shares,
        "never_sold": partial(_row_count, reports.products_never_sold),
        "units_by_category": reports.units_by_category,
    },
    "regions": {
        "revenue_by_state": reports.revenue_by_state,
        "top_state": partial(_top_states, limit=1),
    },
}

# The visuals only need sales aggregated at these three grains.
_GRAINS = (
    ("order_date", "month_start", "order_year", "category"),
    ("product_id",),
    ("customer_id",),
)


def publish_pages(shop: Shop, output_dir: str) -> list[PublishedVisual]:
    """Overwrite ``<output_dir>/<page>/<visual>`` for every visual. ``shop`` should be materialized.

    To publish a filtered dashboard, pass the shop through
    :func:`~tillroll.dashboard.slicers.filter_shop` first.
    """
    shop = shop.with_subtotals(*_GRAINS)

    def publish_visual(page: str, visual: str) -> PublishedVisual:
        row_count = write_csv(
            PAGES[page][visual](shop), files.join_path(output_dir, page, visual)
        )
        return PublishedVisual(page, visual, row_count)

    tasks = [
        partial(publish_visual, page, visual)
        for page in PAGES
        for visual in PAGES[page]
    ]
    return run_concurrently(shop.products.sparkSession, tasks)
