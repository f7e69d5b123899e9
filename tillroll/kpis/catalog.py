"""Registry of published KPIs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.kpis import reports
from tillroll.shop import Shop


@dataclass(frozen=True)
class Kpi:
    """A KPI's published name, compute function and output schema."""

    name: str
    compute: Callable[[Shop], DataFrame]
    schema: str


# The KPIs only need sales aggregated at these three grains.
KPI_GRAINS = (
    ("order_date", "month_start"),
    ("product_id", "category"),
    ("customer_id",),
)

KPIS = (
    Kpi(
        "kpi_total_revenue",
        reports.total_revenue,
        "total_revenue double, total_orders bigint",
    ),
    Kpi(
        "kpi_monthly_revenue",
        reports.monthly_revenue,
        "year_month string, month_name string, monthly_revenue double, order_count bigint",
    ),
    Kpi(
        "kpi_revenue_by_state",
        reports.revenue_by_state,
        "state string, total_revenue double, order_count bigint, unique_customers bigint",
    ),
    Kpi(
        "kpi_revenue_by_category",
        reports.revenue_by_category,
        "category string, total_revenue double, order_count bigint, avg_order_revenue double",
    ),
    Kpi(
        "kpi_top_customers",
        reports.top_customers,
        "customer_id string, customer_name string, state string, total_revenue double, "
        "order_count bigint, avg_order_value double",
    ),
    Kpi(
        "kpi_top_products",
        reports.top_products,
        "product_id string, product_name string, category string, total_revenue double, "
        "units_sold bigint, avg_revenue_per_order double",
    ),
    Kpi(
        "kpi_units_by_category",
        reports.units_by_category,
        "category string, total_units_sold bigint, total_revenue double",
    ),
    Kpi(
        "kpi_average_order_value",
        reports.average_order_value,
        "average_order_value double, total_revenue double, total_orders bigint",
    ),
    Kpi(
        "kpi_customer_spend",
        reports.customer_spend,
        "avg_customer_spend double, min_customer_spend double, max_customer_spend double",
    ),
    Kpi(
        "kpi_customers_without_orders",
        reports.customers_without_orders,
        "customer_id string, customer_name string, state string, registration_date date",
    ),
    Kpi(
        "kpi_products_never_sold",
        reports.products_never_sold,
        "product_id string, product_name string, category string, price double",
    ),
    Kpi(
        "kpi_monthly_growth",
        reports.monthly_growth,
        "year_month string, month_name string, monthly_revenue double, "
        "prev_month_revenue double, growth_rate_pct double",
    ),
    Kpi(
        "kpi_daily_trend",
        reports.daily_trend,
        "order_date date, order_year int, order_month int, order_day int, daily_revenue double, "
        "daily_orders bigint, avg_daily_order_value double",
    ),
)
