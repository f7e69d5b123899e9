"""Month-over-month changes in revenue and active customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import to_month_index, year_month
from tillroll.functions.money import dollars, order_cents
from tillroll.shop import Shop, sales_measures


def decompose_revenue_change(shop: Shop) -> DataFrame:
    """Decompose each category's revenue change between successive months with sales.

    Three effects are applied in order: units sold (volume), average list price (mix) and discount
    rate (discount). They sum to the total change.
    """
    window = Window.partitionBy("category").orderBy("month_start")
    baseline = F.lag("cents").over(window)

    def scale_baseline(measure: str) -> Column:
        scaled = F.try_divide(
            F.col(measure).cast("double") * baseline, F.lag(measure).over(window)
        )
        return F.coalesce(F.round(scaled), measure)

    volume_adjusted = scale_baseline("units")
    mix_adjusted = scale_baseline("list_cents")
    return (
        shop.sales.groupBy("category", "month_start")
        .agg(*sales_measures(), F.sum(order_cents(discount=None)).alias("list_cents"))
        .select(
            "category",
            year_month("month_start").alias("year_month"),
            dollars(baseline).alias("prev_revenue"),
            dollars(volume_adjusted - baseline).alias("volume_effect"),
            dollars(mix_adjusted - volume_adjusted).alias("mix_effect"),
            dollars(F.col("cents") - mix_adjusted).alias("discount_effect"),
            dollars("cents").alias("monthly_revenue"),
        )
        .filter(F.isnotnull("prev_revenue"))
    )


def compute_buyer_flow(shop: Shop) -> DataFrame:
    """Count each month's known buyers as new, retained or returned (reactivated after a gap).

    ``lost_customers`` bought in the previous calendar month but not in this one. Months without
    buyers are gap-filled, so the running total of new + returned - lost equals the active count.
    """
    month = to_month_index("month_start")
    gap = month - F.lag(month).over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    count_exprs = {
        "active_customers": F.count("*"),
        "new_customers": F.count_if(F.isnull("gap")),
        "retained_customers": F.count_if(F.col("gap") == 1),
        "returned_customers": F.count_if(F.col("gap") > 1),
    }
    # Unpartitioned windows are safe here: there is at most one row per calendar month.
    next_month = F.lead("month_start").over(Window.orderBy("month_start"))
    fill_end = F.coalesce(F.add_months(next_month, -1), "month_start")
    prev_active = F.lag("active_customers", default=0).over(Window.orderBy("month"))
    has_buyers = F.col("month") == F.col("month_start")
    return (
        shop.totals("customer_id", "month_start")
        .withColumn("gap", gap)
        .join(shop.customers, "customer_id", "left_semi")
        .groupBy("month_start")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .withColumn(
            "months", F.sequence("month_start", fill_end, F.expr("INTERVAL 1 MONTH"))
        )
        .withColumn("month", F.explode("months"))
        .withColumns(
            {name: F.when(has_buyers, F.col(name)).otherwise(0) for name in count_exprs}
        )
        .select(
            year_month("month").alias("year_month"),
            *count_exprs,
            (prev_active - F.col("retained_customers")).alias("lost_customers"),
        )
    )
