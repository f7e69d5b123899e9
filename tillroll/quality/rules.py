"""Count and extract raw rows that fail a feed's validation rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.feeds import Feed
from tillroll.functions.money import percent
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize

REPEATED_ID = "repeated_id"


def rule_report(
    feed: Feed, raw_df: DataFrame, extra_rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count the raw rows that fail each rule in a single pass. A row may fail multiple rules.

    ``extra_rules`` maps custom rule names to conditions that are true for failing rows.
    """
    rules = {**feed.rules, **(extra_rules or {})}
    failure_counts = {name: F.count_if(condition) for name, condition in rules.items()}
    failure_counts[REPEATED_ID] = F.count(feed.key) - F.count_distinct(feed.key)
    rule_structs = [
        F.struct(F.lit(name).alias("rule"), count.alias("failed_rows"))
        for name, count in failure_counts.items()
    ]
    return (
        feed.normalized(raw_df)
        .agg(
            F.count("*").alias("checked_rows"), F.array(*rule_structs).alias("entries")
        )
        .select("checked_rows", F.inline("entries"))
        .select(
            F.lit(feed.name).alias("feed"),
            "rule",
            "checked_rows",
            "failed_rows",
            percent("failed_rows", "checked_rows").alias("failed_pct"),
        )
    )


def rejected_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return every raw row dropped by cleaning, unmodified, with its rejection ``reasons``.

    Rows dropped by deduplication have the single reason ``repeated_id``; all others list the rules
    they fail. Rows sharing an id are never gathered into one partition. Instead, the few duplicate
    or invalid rows are materialized with a row number that identifies the row retained for each id.
    """
    # Materialize so the size is known at planning time; if small, the feed need not be shuffled.
    duplicate_keys = materialize(
        raw_df.groupBy(feed.key).count().filter(F.col("count") > 1)
    )
    flagged_df = materialize(
        feed.beside_original(lookup(raw_df, duplicate_keys, feed.key, "left"))
        .filter(F.isnotnull("count") | ~feed.is_valid)
        .select("original.*", F.monotonically_increasing_id().alias("row_no"))
    )
    deduplicated_df = feed.candidates(flagged_df, "row_no").select(
        "row_no", F.lit(True).alias("wins")
    )
    is_duplicate = F.isnotnull(feed.key) & F.isnull("wins")
    reasons = F.when(is_duplicate, F.array(F.lit(REPEATED_ID))).otherwise(
        feed.broken_rules
    )
    return (
        feed.beside_original(flagged_df.join(deduplicated_df, "row_no", "left"))
        .filter(is_duplicate | ~feed.is_valid)
        .select("original.*", reasons.alias("reasons"))
    )
