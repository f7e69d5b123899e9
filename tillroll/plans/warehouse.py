"""Layout, schemas and I/O for the batch pipeline's output directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.cleaning.feeds import CUSTOMERS, FEEDS, PRODUCTS
from tillroll.functions.dates import calendar_fields
from tillroll.functions.money import to_cents
from tillroll.shop import Shop
from tillroll.sources import files
from tillroll.sources.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, columns
from tillroll.sources.tables import MissingInputError, read_parquet, write_parquet

log = logging.getLogger(__name__)

ENRICHED = "orders_enriched"
MASTER_PARQUET = "master_enriched_final"
MASTER_CSV = "master_orders_enriched"
CHANGED_SALES = "changed_sales"
REPORT_FILE = "summary_report.txt"
PROGRESS_FILE = "progress.json"

RANK_COLUMNS = ("rank_in_category", "dense_rank_in_category", "row_num_in_category")
_DELTA_ENCODED = (*(feed.key for feed in FEEDS), *RANK_COLUMNS)

ENRICHED_SCHEMA = columns(
    customer_id=TEXT,
    product_id=TEXT,
    order_id=TEXT,
    quantity=INT,
    discount=DOUBLE,
    order_date=DATE,
    product_name=TEXT,
    category=TEXT,
    price=DOUBLE,
    customer_name=TEXT,
    city=TEXT,
    state=TEXT,
    registration_date=DATE,
    revenue=DOUBLE,
    order_year=INT,
    order_month=INT,
    order_day=INT,
    order_dayofweek=INT,
    order_week=INT,
    year_month=TEXT,
    month_name=TEXT,
    **dict.fromkeys(RANK_COLUMNS, BIGINT),
    prev_order_revenue=DOUBLE,
    next_order_revenue=DOUBLE,
)

# The columns of the master export, in the order that the dashboard expects.
MASTER_COLUMNS = (
    "order_id",
    "order_date",
    "year_month",
    "order_year",
    "order_month",
    "order_day",
    "order_dayofweek",
    "customer_id",
    "customer_name",
    "city",
    "state",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "price",
    "discount",
    "revenue",
)

TABLE_SCHEMAS = {
    **{feed.clean_table: feed.clean_schema for feed in FEEDS},
    ENRICHED: ENRICHED_SCHEMA,
    MASTER_PARQUET: StructType([ENRICHED_SCHEMA[name] for name in MASTER_COLUMNS]),
}


@dataclass(frozen=True)
class Warehouse:
    """An output directory with a subdirectory named after each table, KPI and export."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return files.join_path(self.folder, name)

    def finished_stages(self) -> dict[str, int]:
        """Return the row count for each stage whose output is complete and up to date."""
        path = self.path(PROGRESS_FILE)
        if not files.exists(self.spark, path):
            return {}
        try:
            return json.loads(files.read_text(self.spark, path))
        except json.JSONDecodeError:
            log.warning("%s was cut off; no stage counts as finished", path)
            return {}

    def record_stages(self, stage_row_counts: dict[str, int]) -> None:
        """Overwrite the progress file with the finished stages and their row counts."""
        files.write_text(
            self.spark, self.path(PROGRESS_FILE), json.dumps(stage_row_counts)
        )

    def table(self, name: str) -> DataFrame:
        """Read the named Parquet table."""
        if not files.exists(self.spark, self.path(name)):
            raise MissingInputError(name, self.path(name))
        return read_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Overwrite a Parquet table without a shuffle and return the number of rows written."""
        return write_parquet(
            df,
            self.path(name),
            partition_by,
            rebalance=False,
            delta_encoded=_DELTA_ENCODED,
        )

    def shop(self) -> Shop:
        """Return a ``Shop`` backed by the stored tables, so reports skip cleaning and pricing."""
        derived_cols = (
            to_cents("revenue").alias("cents"),
            *calendar_fields("month_start"),
        )
        return Shop(
            lambda: self.table(ENRICHED).select("*", *derived_cols),
            self.table(PRODUCTS.clean_table),
            partial(self.table, CUSTOMERS.clean_table),
        )

    def register_views(self) -> None:
        """Register ``orders_enriched``, ``customers`` and ``products`` as temporary views."""
        self.table(ENRICHED).createOrReplaceTempView(ENRICHED)
        for feed in (CUSTOMERS, PRODUCTS):
            self.table(feed.clean_table).createOrReplaceTempView(feed.name)

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run Spark SQL against the three views, binding ``:name`` markers to ``parameters``."""
        self.register_views()
        return self.spark.sql(statement, parameters)


def open_shop(
    spark: SparkSession, data_dir: str, for_many_reports: bool = False
) -> Shop:
    """Load a ``Shop`` from raw exports, or from pipeline output whose enrich stage has finished.

    Pipeline output is far cheaper to query because it is already cleaned and priced. Raw exports
    are cleaned again for each report, unless ``for_many_reports`` is set, in which case they are
    cleaned once and materialized in scratch storage.
    """
    warehouse = Warehouse(spark, data_dir)
    if "enrich" in warehouse.finished_stages():
        return warehouse.shop()
    shop = Shop.from_raw(spark, data_dir)
    return shop.materialized() if for_many_reports else shop
