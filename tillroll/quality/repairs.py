"""Suggest heuristic fixes for invalid values that cleaning cannot safely correct.

No data is modified. The feed owner can review the suggestions and correct the source.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.feeds import UNKNOWN
from tillroll.functions.text import US_STATES, translate
from tillroll.operators.joins import lookup
from tillroll.quality.lineage import exported_ids, find_missing_references
from tillroll.sources.exports import RawFeeds

MIN_ABBREVIATION_LENGTH = 3


def find_repairable_ids(feeds: RawFeeds) -> DataFrame:
    """Return orphan ids in orders that match exactly one clean id after trimming and uppercasing.

    ``cause`` distinguishes ids that were never exported from those rejected by cleaning. Ids that
    match multiple clean ids are omitted.
    """

    def add_normalized_id(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn("plain_id", F.upper(F.trim(column)))

    unambiguous_ids = (
        add_normalized_id(exported_ids(feeds).filter("is_valid"), "id")
        .groupBy("dimension", "plain_id")
        .agg(F.min("id").alias("proposed_id"), F.count("*").alias("fits"))
        .filter(F.col("fits") == 1)
    )
    orphan_ids = add_normalized_id(find_missing_references(feeds), "missing_id")
    return lookup(orphan_ids, unambiguous_ids, ["dimension", "plain_id"]).select(
        "dimension", "missing_id", "cause", "proposed_id", "order_count", "units"
    )


def find_invalid_states(customers: DataFrame) -> DataFrame:
    """Return state values of clean customers that are not US states, with suggested corrections.

    Matching ignores non-letters. A value gets a suggestion only if it is a postal abbreviation or
    a prefix of exactly one state name.
    """
    normalized_state = F.regexp_replace(F.upper("state"), r"\P{L}", "")
    return (
        customers.groupBy("state")
        .agg(F.count("*").alias("customer_count"))
        .filter(~F.col("state").isin(UNKNOWN, *US_STATES.values()))
        .withColumn(
            "proposed_state", translate(_build_abbreviation_lookup(), normalized_state)
        )
    )


def _build_abbreviation_lookup() -> dict[str, str]:
    states_by_prefix = defaultdict(list)
    for name in US_STATES.values():
        normalized_name = name.upper().replace(" ", "")
        for length in range(MIN_ABBREVIATION_LENGTH, len(normalized_name) + 1):
            states_by_prefix[normalized_name[:length]].append(name)
    return US_STATES | {
        prefix: names[0]
        for prefix, names in states_by_prefix.items()
        if len(names) == 1
    }
