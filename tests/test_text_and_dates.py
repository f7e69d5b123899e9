"""Tests for the name, state and date column functions."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from tests.support import create_df, collect_tuples
from tillroll.functions import dates, text


def applied(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(column_fn("value")))]


def test_title_case_splits_words_only_on_spaces(spark):
    cases = {
        "  ann o'neil-SMITH ": "Ann O'neil-smith",
        "élise ÖZ\tvon зима": "Élise Öz\tvon Зима",
        "two  spaces": "Two  Spaces",
        "   ": "",
        None: None,
    }
    assert applied(spark, text.title_case, cases) == list(cases.values())


def test_state_name_expands_known_codes(spark):
    cases = {
        " tx ": "Texas",
        "NEW YORK": "New York",
        "NC": "Nc",
        "nev": "Nev",
        None: None,
    }
    assert applied(spark, text.state_name, cases) == list(cases.values())


def test_state_codes_and_names_are_inverses(spark):
    codes = list(text.STATE_NAMES)
    assert (
        applied(spark, lambda code: text.state_code(text.state_name(code)), codes)
        == codes
    )


def test_only_ascii_whitespace_is_collapsed(spark):
    assert applied(spark, text.single_spaced, ["a \t\r\n b\xa0\xa0c"]) == [
        "a b\xa0\xa0c"
    ]


def test_is_iso_date_requires_valid_date_and_exact_format(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2020-1-05",
        " 2020-01-05",
        "2020-01-05\n",
        "2020",
        "",
        None,
    ]
    invalid += [
        "10000-01-01",
        "+10000-01-01",
        "-0001-01-01",
        "2020-01-1T",
        "2020-01-05 00:00",
    ]
    assert applied(spark, dates.is_iso_date, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_calendar_fields_match_standard_library(spark):
    days = [date(2019, 12, 20) + timedelta(days=offset) for offset in range(2_000)]
    field_names = (
        "order_day",
        "order_dayofweek",
        "order_week",
        "year_month",
        "month_name",
    )
    df = create_df(spark, "order_date date", [(day,) for day in days])
    assert collect_tuples(df.select(*dates.calendar_fields(*field_names))) == [
        (
            day.day,
            day.isoweekday() % 7 + 1,
            day.isocalendar().week,
            f"{day:%Y-%m}",
            f"{day:%b %Y}",
        )
        for day in days
    ]


def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, tzinfo=UTC) for year in (1969, 2024)
    ]
    assert applied(spark, dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert applied(spark, dates.utc_hour, timestamps, "timestamp") == [
        ts.replace(minute=0, second=0) for ts in timestamps
    ]
