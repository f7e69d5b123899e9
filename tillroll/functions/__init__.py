"""Column expressions for money, dates, text and CSV lines. All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(column) if isinstance(column, str) else column
