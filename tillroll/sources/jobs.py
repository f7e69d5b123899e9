"""Jobs that read ``feed_lines``, the table that archives the CSV exports line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.csv_feeds import infer_schemas, parse_lines
from tillroll.sources.schemas import RAW_FEEDS
from tillroll.sources.tables import read_input


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived order lines into typed rows and flag malformed records."""
    return _read_archived_feed(spark, data_dir, "orders")


def read_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived customer lines into rows and flag malformed records."""
    return _read_archived_feed(spark, data_dir, "customers")


def read_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived product lines into typed rows and flag malformed records."""
    return _read_archived_feed(spark, data_dir, "products")


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its values to help detect schema drift."""
    return infer_schemas(read_input(spark, data_dir, "feed_lines"))


def _read_archived_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    lines_df = read_input(spark, data_dir, "feed_lines")
    records_df = lines_df.filter((F.col("feed") == feed) & (F.col("line_no") > 1))
    return parse_lines(records_df.select("line_id", "line_text"), RAW_FEEDS[feed])
