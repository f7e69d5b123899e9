"""Jobs that clean the raw exports in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.cleaning.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feed
from tillroll.sources.exports import read_raw_feed


def clean_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a raw feed, then deduplicate, validate and standardize it."""
    return feed.clean(read_raw_feed(spark, data_dir, feed.name))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a name and a valid registration date, expanding state abbreviations."""
    return clean_feed(spark, data_dir, CUSTOMERS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a positive price, standardizing names and categories."""
    return clean_feed(spark, data_dir, PRODUCTS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with both foreign keys, quantity > 0, a discount in [0, 1] and a valid date."""
    return clean_feed(spark, data_dir, ORDERS)
