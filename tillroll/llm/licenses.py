"""Detect license notices with ordered signature rules, using only built-in Spark functions.

Each document is scanned within its own row, so there is no shuffle and no data leaves the JVM.
A keyword prefilter selects the few rules that could match, and only their regexes are evaluated.
"""

from __future__ import annotations

import json
import string
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import with_struct_fields
from tillroll.llm.license_rules import DENIAL, RULES, Rule

_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Match the license rules against each text and add the results as columns.

    * ``n_words``: the word count, where a word is a run of letters, digits or non-ASCII characters;
    * ``matches``: all rule matches in text order, as ``(start, end, rule)`` with the word range
      ``[start, end)`` and the rule index;
    * ``detections``: the unsuppressed, labelled matches, with ``label`` and ``priority``. A match
      is suppressed by a longer match that contains it, or by one with the same span and a higher
      priority (the earlier rule wins ties). A remaining match is then suppressed if it overlaps
      another remaining match of higher priority;
    * ``licenses``: the sorted, distinct labels of the detections;
    * ``score``: the highest detection priority as a fraction of the maximum, or 0 if there is none.

    A null text has zero words and empty arrays, like any text without a notice. Each row is
    scanned independently and in full, regardless of its id.
    Other columns are preserved unless a result column replaces them. Empty input returns no rows.
    """
    labels, priorities = (
        _nested_literal(
            [getattr(rule, name) for rule in rules], f"array<{element_type}>"
        )
        for name, element_type in (("label", "string"), ("priority", "int"))
    )

    def to_detection(match: Column) -> Column:
        return match.withField("label", labels[match["rule"]]).withField(
            "priority", priorities[match["rule"]]
        )

    def build_result(n_words: Column, matches: Column, detections: Column) -> Column:
        max_priority = F.coalesce(F.array_max(detections["priority"]), F.lit(0))
        return F.struct(
            n_words.cast("long").alias("n_words"),
            matches.alias("matches"),
            detections.alias("detections"),
            F.sort_array(F.array_distinct(detections["label"])).alias("licenses"),
            F.least(max_priority / DENIAL, F.lit(1.0)).alias("score"),
        )

    def resolve_matches(n_words: Column, matches: Column) -> Column:
        unsuppressed = _filter_unsuppressed(F.transform(matches, to_detection))
        labelled = F.filter(
            unsuppressed, lambda detection: detection["label"].isNotNull()
        )
        return _let(
            labelled, lambda detections: build_result(n_words, matches, detections)
        )

    def scan_text(normalized: Column) -> Column:
        def scan_words(words: Column) -> Column:
            n_words = F.when(normalized == "", 0).otherwise(F.size(words))
            return _let(
                _match_rules(normalized, words, rules),
                lambda matches: resolve_matches(n_words, matches),
            )

        return _let(F.split(normalized, " "), scan_words)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return with_struct_fields(
        docs,
        _let(F.trim(F.regexp_replace(lowercased, _WORD_SEPARATOR, " ")), scan_text),
    )


def _match_rules(normalized: Column, words: Column, rules: Sequence[Rule]) -> Column:
    """Return the sorted matches of all rules that have a keyword in ``words``."""
    keyword_index = defaultdict(list)
    for index, rule in enumerate(rules):
        for keyword in rule.keywords.split():
            keyword_index[keyword].append(index)
    rules_by_keyword = _nested_literal(keyword_index, "map<string, array<int>>")
    patterns = _nested_literal(
        [f" ({rule.pattern})(?= )" for rule in rules], "array<string>"
    )
    padded = F.concat(F.lit(" "), normalized, F.lit(" "))

    def find_matches(rule: Column) -> Column:
        # Spark only reports the position of the first match, so wrap every match in brackets and
        # find the indices of the bracketed words.
        def extract_spans(marked_words: Column) -> Column:
            starts = _indices_where(marked_words, lambda word: word.startswith("<"))
            ends = _indices_where(marked_words, lambda word: word.endswith(">"))
            return F.zip_with(
                starts,
                ends,
                lambda start, end: F.struct(
                    (start - 1).alias("start"), end.alias("end"), rule.alias("rule")
                ),
            )

        marked_text = F.regexp_replace(padded, patterns[rule], F.lit(" <$1>"))
        return _let(F.split(marked_text, " "), extract_spans)

    keywords = F.array_intersect(words, F.map_keys(rules_by_keyword))
    candidate_rules = F.array_distinct(
        F.flatten(F.transform(keywords, lambda word: rules_by_keyword[word]))
    )
    matching_rules = F.filter(
        candidate_rules, lambda rule: F.regexp_like(padded, patterns[rule])
    )
    return F.sort_array(F.flatten(F.transform(matching_rules, find_matches)))


def _filter_unsuppressed(detections: Column) -> Column:
    """Return the unsuppressed detections, in time linear in the number of detections."""

    def build_sort_key(span: Column) -> Column:
        keys = (span["start"], -span["end"], -span["priority"], span["rule"], span)
        return F.struct(*(key.alias(f"key{index}") for index, key in enumerate(keys)))

    def deduplicate_by_start(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, index: ~span["start"].eqNullSafe(
                F.get(sorted_spans, index - 1)["start"]
            ),
        )

    def contains(other: Column, span: Column) -> Column:
        return (other["start"] < span["start"]) & (other["end"] >= span["end"])

    def overlaps_with_higher_priority(other: Column, span: Column) -> Column:
        overlaps = (other["start"] < span["end"]) & (span["start"] < other["end"])
        return overlaps & (other["priority"] > span["priority"])

    sorted_spans = F.sort_array(F.transform(detections, build_sort_key))["key4"]
    return _drop_suppressed_overlaps(
        _drop_suppressed_overlaps(_let(sorted_spans, deduplicate_by_start), contains),
        overlaps_with_higher_priority,
    )


def _drop_suppressed_overlaps(
    detections: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop each detection that is suppressed by an overlapping detection.

    Start positions are strictly increasing, so the array indices of two overlapping detections
    differ by at most the maximum span length.
    """

    def filter_spans(spans: Column) -> Column:
        def filter_within_radius(radius: Column) -> Column:
            def is_unsuppressed(span: Column, index: Column) -> Column:
                nearby_spans = F.slice(
                    spans, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
                )
                return ~F.exists(nearby_spans, lambda other: suppresses(other, span))

            return F.filter(spans, is_unsuppressed)

        lengths = F.transform(spans, lambda span: span["end"] - span["start"])
        return _let(F.array_max(lengths), filter_within_radius)

    return _let(detections, filter_spans)


def _indices_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    return F.array_compact(
        F.transform(values, lambda value, index: F.when(condition(value), index))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark would re-evaluate it at each use in a lambda."""
    return F.transform(F.array(value), body)[0]


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal that Spark constant-folds during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
