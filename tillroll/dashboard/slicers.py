"""The dashboard's year, month, state and category filters.

An empty or missing list disables that filter. Otherwise a value has to match exactly, and null
never matches. :func:`filter_shop` applies one filter selection to any report. The other functions
evaluate a whole table of slicers (saved filter selections) in a single pass over the sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import dollars, mean_dollars
from tillroll.kpis.reports import TOP_N
from tillroll.operators.gather import rebalance_by_keys
from tillroll.operators.joins import lookup
from tillroll.operators.selection import top_per_group
from tillroll.shop import Shop, sales_measures, summed_measures

FILTER_COLUMNS = ("order_year", "order_month", "state", "category")

_ID_COLUMNS = ("customer_id", "product_id")


def filter_shop(
    shop: Shop,
    years: Sequence[int] | None = None,
    months: Sequence[int] | None = None,
    states: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> Shop:
    """Apply one filter selection to the shop. Scans of stored sales skip unselected months."""
    filters = dict(
        zip(FILTER_COLUMNS, (years, months, states, categories), strict=True)
    )

    def apply_filters(df: DataFrame) -> DataFrame:
        for column, values in filters.items():
            if values and column in df.columns:
                df = df.filter(F.col(column).isin(list(values)))
        return df

    sales = shop.with_customer(shop.sales, "state") if states else shop.sales
    return Shop(
        lambda: apply_filters(sales),
        apply_filters(shop.products),
        lambda: apply_filters(shop.customers),
    )


def aggregate_by_slicer(shop: Shop, slicers: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``cents``, ``orders`` and ``units`` by ``slicer_id`` and the given sales columns.

    Sales are pre-aggregated before the join to their matching slicers. At customer or product
    grain that would barely reduce the row count, so they are rebalanced by that id instead.
    """
    if id_keys := [key for key in keys if key in _ID_COLUMNS]:
        sales = rebalance_by_keys(shop.with_customer(shop.sales, "state"), *id_keys)
        return (
            _join_matching_slicers(sales, slicers)
            .groupBy("slicer_id", *keys)
            .agg(*sales_measures())
        )
    matched_totals = _join_matching_slicers(
        _aggregate_to_filter_grain(shop, *keys), slicers
    )
    return matched_totals.groupBy("slicer_id", *keys).agg(*summed_measures())


def executive_cards(shop: Shop) -> DataFrame:
    """Return one row with revenue, order count, average order value and units sold."""
    return shop.totals().select(*_card_columns())


def cards(shop: Shop, slicers: DataFrame) -> DataFrame:
    """Return the executive cards for each slicer, including slicers that match no sales."""
    totals = aggregate_by_slicer(shop, slicers)
    all_slicer_totals = slicers.select("slicer_id").join(totals, "slicer_id", "left")
    return all_slicer_totals.select("slicer_id", *_card_columns())


def customer_and_product_cards(shop: Shop, slicers: DataFrame) -> DataFrame:
    """Return buyers, their average spend, inactive customers and unsold products per slicer.

    Every buyer in a slicer's sales matches its state filter, and every product sold matches its
    category filter. Inactive and unsold counts are therefore subtractions and need no anti-join.
    """
    null = F.lit(None)
    customer_record = F.struct("customer_id", null.alias("product_id"), "cents")
    product_record = F.struct(
        null.alias("customer_id"), "product_id", null.alias("cents")
    )
    exploded_sales = shop.with_customer(shop.sales, "state").select(
        *FILTER_COLUMNS, F.inline(F.array(customer_record, product_record))
    )
    is_known = (F.isnotnull("customer_id") & F.isnotnull("state")).alias("is_known")
    activity_totals = (
        _join_matching_slicers(rebalance_by_keys(exploded_sales, *_ID_COLUMNS), slicers)
        .groupBy("slicer_id", *_ID_COLUMNS, is_known)
        .agg(F.sum("cents").alias("cents"))
        .groupBy("slicer_id")
        .agg(
            F.count("customer_id").alias("buying_customers"),
            F.sum(F.when(F.isnotnull("customer_id"), F.col("cents"))).alias("cents"),
            F.count_if("is_known").alias("known_buyers"),
            F.count("product_id").alias("sold_products"),
        )
    )
    customer_counts = _count_matching_members(
        shop.customers, "state", slicers, "state_list", "customers"
    )
    product_counts = _count_matching_members(
        shop.products, "category", slicers, "category_list", "products"
    )
    return (
        customer_counts.join(product_counts, "slicer_id")
        .join(activity_totals, "slicer_id", "left")
        .fillna(0)
        .select(
            "slicer_id",
            "buying_customers",
            mean_dollars("cents", "buying_customers").alias("avg_customer_spend"),
            (F.col("customers") - F.col("known_buyers")).alias(
                "customers_without_orders"
            ),
            (F.col("products") - F.col("sold_products")).alias("products_never_sold"),
        )
    )


def top_customers(shop: Shop, slicers: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top known customers by revenue for each slicer."""
    top_buyers = _top_n_per_slicer(
        _aggregate_known_buyers(shop, slicers), "customer_id", limit
    )
    return top_buyers.join(shop.customers.drop("state"), "customer_id").select(
        "slicer_id",
        "position",
        "customer_id",
        "customer_name",
        dollars("cents").alias("total_revenue"),
        F.col("orders").alias("order_count"),
        mean_dollars("cents", "orders").alias("avg_order_value"),
    )


def top_products(shop: Shop, slicers: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top products by revenue for each slicer.

    All sales of a product are at its catalogue price, which is therefore their mean price too.
    """
    return (
        _top_n_per_slicer(
            aggregate_by_slicer(shop, slicers, "product_id"), "product_id", limit
        )
        .join(shop.products, "product_id")
        .select(
            "slicer_id",
            "position",
            "product_id",
            "product_name",
            dollars("cents").alias("total_revenue"),
            F.col("units").alias("units_sold"),
            F.col("price").alias("avg_price"),
        )
    )


def state_table(shop: Shop, slicers: DataFrame) -> DataFrame:
    """Return revenue, orders and distinct buyers per slicer for every state with sales."""
    return _aggregate_by_state(shop, slicers).select("slicer_id", *_state_columns())


def top_states(shop: Shop, slicers: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top states by revenue for each slicer; position 1 is the highest."""
    ranked_states = _top_n_per_slicer(
        _aggregate_by_state(shop, slicers), "state", limit
    )
    return ranked_states.select("slicer_id", "position", *_state_columns())


def state_breakdown(shop: Shop, slicers: DataFrame) -> DataFrame:
    """Return registered customers, buyers, orders and revenue for each state a slicer matches.

    Only the state filter applies to registered customers, so states without sales are included.
    """
    customer_counts = shop.customers.groupBy("state").agg(
        F.count("*").alias("customer_count")
    )
    # Give each state two join keys: its name, and null to match slicers with no state filter.
    keyed_counts = customer_counts.withColumn(
        "choice", F.explode(F.array("state", F.lit(None)))
    )
    state_keys = F.when(
        _is_unfiltered("state_list"), F.array(F.lit(None).cast("string"))
    ).otherwise(F.array_compact(F.array_distinct("state_list")))
    slicer_states = slicers.select("slicer_id", F.explode(state_keys).alias("chosen"))
    return (
        keyed_counts.join(slicer_states, F.col("choice").eqNullSafe(F.col("chosen")))
        .join(_aggregate_by_state(shop, slicers), ["slicer_id", "state"], "left")
        .select(
            "slicer_id",
            "state",
            "customer_count",
            F.coalesce("unique_customers", F.lit(0)).alias("buying_customers"),
            F.coalesce("orders", F.lit(0)).alias("order_count"),
            dollars(F.coalesce("cents", F.lit(0))).alias("total_revenue"),
        )
    )


def build_filter_cube(shop: Shop) -> DataFrame:
    """Precompute the cards for every filter combination, so the dashboard need not aggregate.

    ``grouped_by`` lists a row's grouping columns, which distinguishes a null state or category
    from a subtotal over all values.
    """
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in FILTER_COLUMNS)
    )
    revenue, orders, avg_order_value, units = _card_columns()
    return (
        _aggregate_to_filter_grain(shop)
        .cube(*FILTER_COLUMNS)
        .agg(
            F.when(grouped_by == "", "all").otherwise(grouped_by).alias("grouped_by"),
            *summed_measures(),
        )
        .filter(F.col("orders") > 0)
        .select("grouped_by", *FILTER_COLUMNS, revenue, orders, units, avg_order_value)
    )


def _card_columns() -> list[Column]:
    """Build the four card columns from totals. Without sales, count and average are 0, not null."""
    avg_order_value = F.try_divide(dollars("cents"), "orders")
    return [
        dollars("cents").alias("total_revenue"),
        F.coalesce("orders", F.lit(0)).alias("total_orders"),
        F.coalesce(avg_order_value, F.lit(0.0)).alias("average_order_value"),
        F.col("units").alias("total_units_sold"),
    ]


def _aggregate_to_filter_grain(shop: Shop, *keys: str) -> DataFrame:
    """Aggregate sales by the given keys and all filter columns."""
    grain = dict.fromkeys((*keys, *FILTER_COLUMNS))
    return (
        shop.with_customer(shop.sales, "state").groupBy(*grain).agg(*sales_measures())
    )


def _aggregate_known_buyers(shop: Shop, slicers: DataFrame) -> DataFrame:
    return aggregate_by_slicer(shop, slicers, "customer_id", "state").filter(
        F.isnotnull("state")
    )


def _aggregate_by_state(shop: Shop, slicers: DataFrame) -> DataFrame:
    by_state = _aggregate_known_buyers(shop, slicers).groupBy("slicer_id", "state")
    return by_state.agg(*summed_measures(), F.count("*").alias("unique_customers"))


def _state_columns() -> list[Column | str]:
    return [
        "state",
        dollars("cents").alias("total_revenue"),
        F.col("orders").alias("order_count"),
        "unique_customers",
    ]


def _top_n_per_slicer(totals: DataFrame, tiebreak_column: str, limit: int) -> DataFrame:
    return top_per_group(
        totals, ["slicer_id"], [F.desc("cents"), tiebreak_column], limit
    )


def _is_unfiltered(list_column: str) -> Column:
    return F.coalesce(F.array_size(list_column), F.lit(0)) == 0


def _join_matching_slicers(df: DataFrame, slicers: DataFrame) -> DataFrame:
    """Return each row once per matching slicer, with its ``slicer_id``.

    Every slicer explodes to at most twelve months, which makes this an equi-join.
    """
    all_months = F.sequence(F.lit(1), F.lit(12))
    months = F.when(_is_unfiltered("month_list"), all_months).otherwise(
        F.array_intersect(all_months, "month_list")
    )
    list_to_column = {
        "year_list": "order_year",
        "state_list": "state",
        "category_list": "category",
    }
    slicer_months = slicers.select(
        "slicer_id", F.explode(months).alias("order_month"), *list_to_column
    )
    matches = lookup(df, slicer_months, "order_month")
    for list_column, column in list_to_column.items():
        matches = matches.filter(
            _is_unfiltered(list_column) | F.array_contains(list_column, F.col(column))
        )
    return matches.drop(*list_to_column)


def _count_matching_members(
    dimension: DataFrame,
    column: str,
    slicers: DataFrame,
    list_column: str,
    output_column: str,
) -> DataFrame:
    """Count the dimension rows that match each slicer's ``list_column`` filter."""
    counts = dimension.rollup(column).agg(
        (F.grouping(column) == 1).alias("is_total"), F.count("*").alias("members")
    )
    filter_values = slicers.select(
        "slicer_id",
        _is_unfiltered(list_column).alias("is_open"),
        F.explode_outer(F.array_distinct(list_column)).alias("value"),
    )
    join_conditions = [
        F.col("is_open") == F.col("is_total"),
        F.col("value").eqNullSafe(F.col(column)),
    ]
    return (
        filter_values.join(
            counts.filter(F.col("is_total") | F.isnotnull(column)),
            join_conditions,
            "left",
        )
        .groupBy("slicer_id")
        .agg(F.sum("members").alias(output_column))
    )
