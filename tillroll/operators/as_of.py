"""Skew-tolerant as-of (point-in-time) join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sliced_window import SlicedWindow, last_non_null
from tillroll.sources.scratch import materialize


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    row_id: str,
    ahead: bool = False,
) -> DataFrame:
    """Join each row to the latest values in ``events`` for its key at or before its ``time``.

    With ``ahead``, use the earliest values at or after its time instead. Null values are skipped,
    so wrap a value in a struct to allow resetting it to null. Events must be unique by key and
    timestamp. An event with a null timestamp is the fallback when no other event applies.

    Rows and events are unioned into one timeline per key, and the values are forward-filled. The
    work is linear and spread over many tasks, even if one key has most of the rows and events.
    """
    fill_cols = {
        name: last_non_null(name) for name in events.columns if name not in (key, time)
    }
    timeline = materialize(events.unionByName(rows, allowMissingColumns=True))
    # Nulls sort first: events with no timestamp lead, and events precede rows at the same time.
    order_by = [-F.unix_micros(time) if ahead else time, row_id]
    filled = SlicedWindow.over(timeline, [key], order_by).with_columns(
        timeline, **fill_cols
    )
    return filled.filter(F.isnotnull(row_id)).select(*rows.columns, *fill_cols)
