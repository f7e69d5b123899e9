"""Strict date parsing and calendar fields that do not depend on the session's time zone."""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import as_column

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def is_iso_date(text: Column | str) -> Column:
    """Check for a valid date from year 1 on, formatted exactly as ``yyyy-MM-dd``; never null.

    A cast also accepts unpadded fields, spaces and times, so the text has to round-trip unchanged.
    """
    text = as_column(text)
    round_trips = text.try_cast("date").cast("string") == text
    return F.coalesce((text >= "0001") & round_trips, F.lit(False))


def year_month(date: Column | str) -> Column:
    """Format a date as year and month, like ``2023-07``."""
    return F.concat(_zero_pad(F.year(date), 4), F.lit("-"), _zero_pad(F.month(date), 2))


def month_name(date: Column | str) -> Column:
    """Format a date as an English month abbreviation and year, like ``Jul 2023``."""
    return F.concat(F.monthname(date), F.lit(" "), _zero_pad(F.year(date), 4))


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


_CALENDAR_FIELDS = {
    "order_year": F.year,
    "order_month": F.month,
    "order_day": F.dayofmonth,
    "order_dayofweek": F.dayofweek,
    "order_week": F.weekofyear,
    "year_month": year_month,
    "month_name": month_name,
    "month_start": lambda date: F.trunc(date, "month"),
}


@cache
def calendar_fields(*names: str) -> tuple[Column, ...]:
    """Derive the named fields from ``order_date``, using Sunday = 1 and ISO week numbers."""
    return tuple(_CALENDAR_FIELDS[name]("order_date").alias(name) for name in names)


def to_month_index(date: Column | str) -> Column:
    """Convert a date to an index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def is_one_of(column: str, dates: Iterable[datetime.date]) -> Column:
    """Build an ``IN`` predicate on a date column that can be pushed down to Parquet scans."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))
