"""Read a shop's CSV exports. Malformed lines are flagged and never fail the load."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions import csv
from tillroll.functions.dates import is_iso_date
from tillroll.operators.selection import first_per_key
from tillroll.sources import files
from tillroll.sources.schemas import DOUBLE, INT, RAW_FEEDS
from tillroll.sources.tables import MissingInputError

_NUMBER_PARSERS = {INT: csv.parse_int, DOUBLE: csv.parse_double}
_BYTE_ORDER_MARK = chr(0xFEFF)

# With no quoting and a Unicode noncharacter as the separator, Spark's CSV source handles headers,
# compression and file splits, but returns each line as a single field.
_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_WHOLE_LINE_OPTIONS = {"header": True, "sep": chr(0xFDD0), "quote": "", **_LINE_OPTIONS}


def list_feed_files(
    spark: SparkSession, input_dir: str, feed: str
) -> list[files.Entry]:
    """List the input files and directories for a feed.

    For example, the feed ``orders`` matches ``orders.csv``, files like ``orders_0001.csv``, or an
    ``orders`` directory. Files may be compressed.
    """
    return files.list_entries(spark, input_dir, f"{feed}{{,.csv*,_*.csv*}}")


def read_feed_files(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """Read a feed's CSV files into typed rows with an ``is_malformed`` flag.

    Spark splits large files and drops each file's header, which is its first line even if blank.
    """
    paths = [
        files.glob_escape(entry.path)
        for entry in list_feed_files(spark, input_dir, feed)
    ]
    if not paths:
        raise MissingInputError(feed, input_dir)
    lines = spark.read.options(**_WHOLE_LINE_OPTIONS).csv(paths, "line_text string")
    lines = lines.union(_lines_after_blank_headers(spark, paths))
    trimmed_lines = lines.withColumn("line_text", F.rtrim("line_text", F.lit("\r")))
    return parse_lines(trimmed_lines, RAW_FEEDS[feed])


def _lines_after_blank_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recover records that Spark's CSV source drops as headers after skipping blank lines."""
    first_blocks = (
        spark.read.options(**_LINE_OPTIONS)
        .text(paths)
        .filter(F.col("_metadata.file_block_start") == 0)
        .select(
            "value",
            "_metadata.file_path",
            F.monotonically_increasing_id().alias("place"),
        )
    )
    non_blank_position = F.when(F.col("value").rlike(r"[^\x00-\x20]"), F.col("place"))
    has_blank_header = F.min(non_blank_position) > F.min("place")
    return (
        first_blocks.groupBy(F.xxhash64("file_path"))
        .agg(
            F.when(has_blank_header, F.min_by("value", non_blank_position)).alias(
                "line_text"
            )
        )
        .select("line_text")
        .dropna()
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text``, replacing it with the schema's columns and an ``is_malformed`` flag.

    Fields are mapped by position; empty and missing fields are null. A line is malformed if it has
    invalid quoting, the wrong number of fields, or an unparseable number. Blank lines are skipped.
    """
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    # The generator blocks predicate pushdown, which would split the line again for each filter.
    records = lines.filter(~csv.is_blank("line_text")).select(
        *passthrough_columns,
        F.explode(F.array(csv.split_record("line_text"))).alias("fields"),
    )
    untyped_df = records.select(
        *passthrough_columns,
        F.array_size("fields").alias("field_count"),
        *(
            csv.unquote_field(F.get("fields", i)).alias(name)
            for i, name in enumerate(schema.names)
        ),
    )
    numeric_exprs = {
        field.name: _NUMBER_PARSERS[field.dataType](field.name)
        for field in schema
        if field.dataType in _NUMBER_PARSERS
    }
    parse_failures = [
        F.isnotnull(name) & expr.isNull() for name, expr in numeric_exprs.items()
    ]
    is_malformed = reduce(
        operator.or_, parse_failures, ~F.col("field_count").eqNullSafe(len(schema))
    )
    return untyped_df.withColumns({**numeric_exprs, "is_malformed": is_malformed}).drop(
        "field_count"
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values for each header column of each file.

    ``lines`` has the columns ``file_name``, ``line_no`` and ``line_text``. A single non-numeric
    value widens a numeric column to ``string``, exposing files that violate the feed's schema.
    """
    value = F.col("value")
    type_checks = _type_checks(value)
    column_stats = (
        _explode_fields(lines.filter(F.col("line_no") > 1), "value")
        .filter(value.isNotNull())
        .groupBy("file_name", "position")
        .agg(
            F.count("*").alias("filled_values"),
            *(
                F.bool_and(check).alias(type_name)
                for type_name, check in type_checks.items()
            ),
        )
    )
    header_lines = first_per_key(
        lines.filter(F.col("line_no") == 1), ["file_name"], ["line_text"]
    ).withColumn(
        "line_text", F.regexp_replace("line_text", rf"\A{_BYTE_ORDER_MARK}", "")
    )
    inferred_type = F.coalesce(
        *(F.when(F.col(name), name) for name in type_checks), F.lit("string")
    )
    return (
        _explode_fields(header_lines, "column_name")
        .join(column_stats, ["file_name", "position"], "left")
        .select(
            "file_name",
            "position",
            "column_name",
            F.coalesce("filled_values", F.lit(0)).alias("filled_values"),
            inferred_type.alias("inferred_type"),
        )
    )


def _type_checks(value: Column) -> dict[str, Column]:
    """Map each type name, narrowest first, to a check that ``value`` parses as that type."""
    is_integer = value.rlike(rf"\A{csv.INTEGER_PATTERN}\z")
    return {
        "int": is_integer & value.try_cast("int").isNotNull(),
        "bigint": is_integer & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(rf"\A{csv.NUMBER_PATTERN}\z"),
        "date": is_iso_date(value),
    }


def _explode_fields(lines: DataFrame, output_column: str) -> DataFrame:
    """Explode each parseable line into one row per field."""
    return (
        lines.filter(~csv.is_blank("line_text"))
        .select(
            "file_name",
            F.posexplode(csv.split_record("line_text")).alias("index", "field"),
        )
        .select(
            "file_name",
            (F.col("index") + 1).alias("position"),
            csv.unquote_field("field").alias(output_column),
        )
    )
