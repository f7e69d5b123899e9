"""Analytics jobs that read a raw export directory or the output directory of a pipeline run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.insights import baskets, catalogue, customers, estimates, movements
from tillroll.plans.warehouse import open_shop
from tillroll.sources import files
from tillroll.sources.scratch import materialize, output_folder
from tillroll.sources.tables import write_csv


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lifetime value profile for each customer to target win-back campaigns."""
    return customers.build_lifetime_profiles(open_shop(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer by recency, frequency and spend for campaign segmentation."""
    return customers.compute_rfm_scores(open_shop(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort."""
    return customers.build_cohorts(open_shop(spark, data_dir))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned buyers per month."""
    return movements.compute_buyer_flow(open_shop(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's monthly revenue change into volume, mix and discount effects."""
    return movements.decompose_revenue_change(open_shop(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis of the catalogue to support stocking and delisting decisions."""
    return catalogue.assign_abc_classes(open_shop(spark, data_dir))


def discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forgone revenue by category and discount level."""
    return catalogue.aggregate_by_discount(open_shop(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress order size on discount for each category."""
    return catalogue.fit_discount_regression(open_shop(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: pairs that at least three customers each bought in a single day."""
    return baskets.find_frequent_pairs(open_shop(spark, data_dir).sales)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by state and month, with all subtotals."""
    return estimates.estimate_unique_buyers(open_shop(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles for each category."""
    return estimates.estimate_revenue_percentiles(open_shop(spark, data_dir))


def stratified_sales_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a weighted 1% sample of sales to CSV for use in desktop tools, and return it."""
    sample = materialize(estimates.sales_extract(open_shop(spark, data_dir)))
    write_csv(
        sample, files.join_path(output_folder(spark, output_dir), "sales_extract")
    )
    return sample
