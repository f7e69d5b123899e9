"""Customer churn and spend prediction.

Both models train on a snapshot of each customer taken one horizon before the cutoff, with labels
from the customer's activity between that date and the cutoff. Predictions use the same features
computed as of the cutoff.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import dollars
from tillroll.models.regression import LogisticModel, steady
from tillroll.shop import Shop
from tillroll.sources.scratch import materialize

CUTOFF = date(2024, 7, 1)
HORIZON_DAYS = 184

# Smoothing priors, so that a single order is not extrapolated to a daily order of the same value.
_PRIOR_DAYS = 90
_PRIOR_ORDERS = 10

_THEN, _NOW = "a_horizon_ago", "at_cutoff"


def churn_risk(
    shop: Shop, cutoff: date = CUTOFF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict churn (no sale within the horizon) for each customer ID with a pre-cutoff sale."""
    snapshots = _build_snapshots(shop, cutoff, horizon_days)
    return snapshots.select(
        "customer_id",
        _churned(_NOW).alias("churned"),
        _fit_churn(snapshots)(_NOW).alias("churn_probability"),
    )


def expected_spend(
    shop: Shop, cutoff: date = CUTOFF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict spend within the horizon for each customer ID with a pre-cutoff sale.

    The prediction is retention probability * order rate * order value, calibrated so that the
    same formula reproduces the actual total for the previous horizon.
    """
    snapshots = _build_snapshots(shop, cutoff, horizon_days)
    churn_prob = _fit_churn(snapshots)
    avg_order_df = snapshots.agg(
        F.try_divide(F.sum(f"{_NOW}.cents"), F.sum(f"{_NOW}.orders"))
    )
    prior_cents = _PRIOR_ORDERS * float(avg_order_df.first()[0] or 0)

    def predict_daily_cents(snapshot_col: str) -> Column:
        stats = F.col(snapshot_col)
        order_value = (stats["cents"] + prior_cents) / (stats["orders"] + _PRIOR_ORDERS)
        return (
            (1 - churn_prob(snapshot_col))
            * stats["orders"]
            / _active_days(stats)
            * order_value
        )

    actual_cents = F.sum(F.col(f"{_THEN}.later_cents"))
    scale = snapshots.agg(
        F.try_divide(actual_cents, F.sum(predict_daily_cents(_THEN)))
    ).first()[0]
    return snapshots.select(
        "customer_id",
        dollars(f"{_NOW}.cents").alias("past_spend"),
        dollars(F.coalesce(f"{_NOW}.later_cents", F.lit(0))).alias("actual_spend"),
        dollars(predict_daily_cents(_NOW) * steady(scale or horizon_days)).alias(
            "predicted_spend"
        ),
    )


def _build_snapshots(shop: Shop, cutoff: date, horizon_days: int) -> DataFrame:
    """Build both snapshots per customer in one pass. A snapshot before the first sale is null."""
    horizon = timedelta(days=horizon_days)

    def build_snapshot(as_of_date: date) -> Column:
        age_days = F.datediff(F.lit(as_of_date), "order_date")
        is_past = age_days > 0
        is_in_horizon = age_days.between(1 - horizon_days, 0)
        stats = F.struct(
            F.min(F.when(is_past, age_days)).alias("days_idle"),
            F.max(age_days).alias("days_known"),
            F.count_if(is_past).alias("visits"),
            F.count_if(age_days.between(1, horizon_days)).alias("recent_visits"),
            F.sum(F.when(is_past, F.col("orders"))).alias("orders"),
            F.sum(F.when(is_past, F.col("cents"))).alias("cents"),
            F.sum(F.when(is_in_horizon, F.col("cents"))).alias("later_cents"),
        )
        return F.when(F.max(age_days) > 0, stats)

    return materialize(
        shop.totals("customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            build_snapshot(cutoff - horizon).alias(_THEN),
            build_snapshot(cutoff).alias(_NOW),
        )
        .filter(F.isnotnull(_NOW))
    )


def _fit_churn(snapshots: DataFrame) -> Callable[[str], Column]:
    """Fit a logistic model; return a function from snapshot column name to churn probability."""
    train_df = snapshots.filter(F.isnotnull(_THEN))
    num_customers, num_churned = train_df.agg(
        F.count("*"), F.count_if(_churned(_THEN))
    ).first()
    if num_churned in (0, num_customers):
        return lambda snapshot_col: F.lit((num_churned + 1) / (num_customers + 2))
    model = LogisticModel.fit(train_df, _churned(_THEN), _build_features(_THEN))
    return lambda snapshot_col: model.probability(_build_features(snapshot_col))


def _build_features(snapshot_col: str) -> list[Column]:
    stats = F.col(snapshot_col)
    missed_visits = stats["days_idle"] * stats["visits"] / _active_days(stats)
    counts = (
        stats[name] for name in ("days_idle", "days_known", "visits", "recent_visits")
    )
    return [F.log1p(value) for value in (*counts, missed_visits)]


def _active_days(stats: Column) -> Column:
    return stats["days_known"] - stats["days_idle"] + _PRIOR_DAYS


def _churned(snapshot_col: str) -> Column:
    return F.isnull(f"{snapshot_col}.later_cents")
