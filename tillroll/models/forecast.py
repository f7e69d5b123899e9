"""Forecast daily revenue as a trend with multiplicative month and weekday seasonality.

Spark aggregates sales by day, and the model is fitted to all daily totals, whose count is bounded
by the date range rather than the data volume. The model is a Poisson regression over every day
since the first with revenue, with older days and outliers down-weighted.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import dollars
from tillroll.session import status_frame
from tillroll.shop import Shop

FIRST_DAY = date(2024, 10, 1)
HORIZON_DAYS = 92

HALF_LIFE_DAYS = 365

# A day whose residual is this multiple of the median absolute residual gets half weight.
_OUTLIER_SCALE = 3.5
# L2 penalty shrinking the trend and seasonal coefficients towards zero, in equivalent days of data.
_SHRINKAGE = 1.0
_IRLS_ITERATIONS = 50


def revenue_forecast(
    shop: Shop, first_day: date = FIRST_DAY, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast and actual revenue for each day of the horizon, training on earlier sales."""
    daily_totals = (
        shop.totals("order_date")
        .select(
            F.datediff("order_date", F.lit(first_day)).alias("offset"), dollars("cents")
        )
        .filter((F.col("offset") < horizon_days) & (F.col("cents") > 0))
        .toArrow()
    )
    observed_offsets, observed_revenue = (
        column.to_numpy() for column in daily_totals.columns
    )
    offsets = np.arange(observed_offsets.min(initial=0), horizon_days)
    revenue = np.zeros(len(offsets))
    revenue[np.searchsorted(offsets, observed_offsets)] = observed_revenue

    days = np.datetime64(first_day) + offsets
    is_training = offsets < 0
    forecast = np.zeros(horizon_days)
    if is_training.any():
        design = _build_design_matrix(days, offsets)
        coefficients = _fit_irls(
            design[is_training], revenue[is_training], -offsets[is_training]
        )
        forecast = np.round(np.exp(design[~is_training] @ coefficients), 2)
    columns = (
        array.tolist()
        for array in (days[~is_training], revenue[~is_training], forecast)
    )
    return status_frame(
        shop.products.sparkSession,
        zip(*columns, strict=True),
        "order_date date, actual_revenue double, forecast_revenue double",
    )


def _build_design_matrix(days: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a design matrix with an intercept, a trend, and one-hot month and weekday columns.

    The trend saturates over the years to limit the leverage of old observations.
    """
    month = days.astype("datetime64[M]").astype(int) % 12
    weekday = days.astype(int) % 7
    indicators = (month[:, None] == np.arange(12), weekday[:, None] == np.arange(7))
    return np.column_stack(
        [np.ones(len(days)), 2 * np.tanh(offsets / 730), *indicators]
    )


def _fit_irls(
    design: np.ndarray, revenue: np.ndarray, age_days: np.ndarray
) -> np.ndarray:
    """Fit by iteratively reweighted least squares, with Cauchy weights on relative residuals."""
    recency_weights = np.maximum(0.5 ** (age_days / HALF_LIFE_DAYS), 1e-9)
    penalty = np.diag([0.0, *[_SHRINKAGE] * (design.shape[1] - 1)])
    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(np.average(revenue, weights=recency_weights))
    for _ in range(_IRLS_ITERATIONS):
        expected = np.exp(design @ coefficients)
        residuals = revenue / expected - 1
        residual_scale = max(np.median(np.abs(residuals[revenue > 0])), 0.01)
        sample_weights = (
            recency_weights
            * expected
            / (1 + (residuals / (_OUTLIER_SCALE * residual_scale)) ** 2)
        )
        sample_weights *= recency_weights.sum() / sample_weights.sum()
        gradient = design.T @ (sample_weights * residuals) - penalty @ coefficients
        step = np.linalg.solve(design.T * sample_weights @ design + penalty, gradient)
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-7:
            break
    return coefficients
