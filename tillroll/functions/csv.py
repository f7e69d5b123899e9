"""Strict parsing of single CSV lines (RFC 4180) and their numeric fields.

Spark's own CSV parser silently repairs malformed quoting and accepts numbers such as ``1e5``,
``NaN`` or ``3f``. A feed has to flag both, so lines and numbers are validated against explicit
patterns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import as_column

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_record(line: Column | str) -> Column:
    """Split a line into fields, keeping their quotes; null if a quote is unclosed or misplaced."""
    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), fields
    )


def unquote_field(field: Column | str) -> Column:
    """Unquote and unescape a field from :func:`split_record`; null if it is empty."""
    field = as_column(field)
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), F.lit(None))
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_double(text: Column | str) -> Column:
    """Parse a plain decimal number, allowing surrounding spaces; null for any other text."""
    text = as_column(text)
    return F.when(_is_number(text), text.try_cast("double"))


def parse_int(text: Column | str) -> Column:
    """Parse like :func:`parse_double`, truncating the fraction; null on 32-bit overflow."""
    text = as_column(text)
    return F.when(_is_number(text), F.substring_index(text, ".", 1).try_cast("int"))


def _is_number(text: Column) -> Column:
    return text.rlike(rf"\A *{NUMBER_PATTERN} *\z")
