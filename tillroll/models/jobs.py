"""Model jobs, each trained on a directory of raw exports or a pipeline run's output directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.categories import predict_categories
from tillroll.models.forecast import FIRST_DAY, revenue_forecast
from tillroll.models.recommendations import build_recommendations
from tillroll.models.retention import CUTOFF, churn_risk, expected_spend
from tillroll.models.segments import segment_buyers
from tillroll.plans.warehouse import open_shop


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar buyers into five segments, from occasional to most valuable."""
    return segment_buyers(open_shop(spark, data_dir))


def forecast_daily_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_DAY
) -> DataFrame:
    """Return forecast and actual daily revenue for the 92 days starting at ``cutoff``."""
    return revenue_forecast(open_shop(spark, data_dir), cutoff)


def predict_customer_churn(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each buyer's churn risk for the six months starting at ``cutoff``."""
    return churn_risk(open_shop(spark, data_dir), cutoff)


def predict_customer_spend(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each buyer's spend in the six months starting at ``cutoff``."""
    return expected_spend(open_shop(spark, data_dir), cutoff)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products to each known buyer, based on sales before ``cutoff``."""
    return build_recommendations(open_shop(spark, data_dir), cutoff)


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name, to fill in missing catalogue values."""
    return predict_categories(open_shop(spark, data_dir).products)
