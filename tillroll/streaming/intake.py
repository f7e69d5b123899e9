"""Deduplicate checkout messages, no matter how late the duplicates arrive.

Spark's stateful deduplication would either evict IDs after a watermark, and so double-count or
drop late messages, or accumulate unbounded state. However, a duplicate is an exact copy with the
same ``sent_at`` as the original. Messages are therefore archived in partitions by the week they
were sent, and each batch is checked only against archived messages for the dates it contains. The
stream is stateless, and the work per batch does not grow over time.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import is_one_of, utc_date
from tillroll.operators.joins import anti_join_large_table
from tillroll.operators.selection import first_per_key
from tillroll.sources import files
from tillroll.sources.schemas import DATE, INPUT_TABLES, columns, concat_schemas
from tillroll.streaming.micro_batches import BATCH_ID, AppendTable


class DailyLog:
    """An :class:`AppendTable` partitioned by week for efficient reads by ``sent_day``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        schema = concat_schemas(schema, columns(sent_day=DATE, sent_week=DATE))
        self._table = AppendTable(spark, path, schema, ["sent_week"])

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of one micro-batch."""
        self._table.append(
            df.withColumn("sent_week", F.trunc("sent_day", "week")), batch_id
        )

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the rows for the given days, including their ``batch_id``."""
        days = sorted(set(days))
        week_starts = {day - timedelta(days=day.weekday()) for day in days}
        return self._table.read_partitions(week_starts).filter(
            is_one_of("sent_day", days)
        )

    def read_since(self, start_date: date) -> DataFrame:
        """Read the rows sent on or after ``start_date``, including their ``batch_id``."""
        week_starts = map(date.fromisoformat, self._table.partitions())
        matching_weeks = [week for week in week_starts if (start_date - week).days < 7]
        return self._table.read_partitions(matching_weeks).filter(
            F.col("sent_day") >= start_date
        )


def get_distinct_sent_days(df: DataFrame) -> list[date]:
    """Return a batch's distinct ``sent_day`` values; dates are few enough to collect safely."""
    return [row.sent_day for row in df.select("sent_day").distinct().collect()]


class MessageArchive:
    """An archive of all messages received by a stream, used for deduplication."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = files.join_path(folder, "received_orders")
        self._archive = DailyLog(spark, path, INPUT_TABLES["live_orders"])

    def first_arrivals(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        """Archive and return deduplicated messages not in earlier batches; idempotent on replay."""
        messages_df = messages_df.withColumn("sent_day", utc_date("sent_at"))
        days = get_distinct_sent_days(messages_df)
        seen_df = self._archive.read(days).filter(F.col(BATCH_ID) < batch_id)
        deduplicated_df = first_per_key(messages_df, ["order_id"], ["sent_at"])
        self._archive.append(
            anti_join_large_table(deduplicated_df, seen_df, "order_id"), batch_id
        )
        return self._archive.read(days).filter(F.col(BATCH_ID) == batch_id)

    def sent_since(self, start_date: date, before_batch: int) -> DataFrame:
        """Return deduplicated messages from earlier batches, sent on or after ``start_date``."""
        return self._archive.read_since(start_date).filter(
            F.col(BATCH_ID) < before_batch
        )
