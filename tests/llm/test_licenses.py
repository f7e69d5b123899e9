"""Test license rule matching and suppression against a brute-force scan with every rule."""

from __future__ import annotations

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_same_multiset,
    documents,
    make_edge_case_rows,
    plain_words,
    write_tables,
)
from tests.support import get_executed_plan, collect_tuples
from tillroll.llm import jobs
from tillroll.llm.license_rules import RULES, Rule
from tillroll.llm.licenses import scan_licenses

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Ich gehe mit Lizenz und mit dir.": [],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "The GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of "
    "the License, or (at your option) any later version": ["gpl-2.0-or-later"],
    "This is not licensed under the GNU General Public License. ALL RIGHTS\nRESERVED": [
        "reserved"
    ],
    "Dual: BSD 3-Clause or MPL 2.0. Tous droits réservés.": [
        "bsd-3-clause",
        "mpl-2.0",
        "reserved",
    ],
    "accby cc byte écc by all rights reservedé": [],
}


def matches(text, rules):
    padded = f" {' '.join(plain_words(text))} "
    return sorted(
        (padded.count(" ", 0, match.start()), padded.count(" ", 0, match.end()), index)
        for index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", padded)
    )


def filter_labeled_matches(candidates, rules):
    def precedence_key(match):
        return match[1] - match[0], rules[match[2]].priority, -match[2]

    def is_contained(match, other):
        return (
            other[0] <= match[0]
            and match[1] <= other[1]
            and precedence_key(other) > precedence_key(match)
        )

    def overlaps_higher_priority(match, other):
        return (
            other[0] < match[1]
            and match[0] < other[1]
            and precedence_key(other)[1] > precedence_key(match)[1]
        )

    for is_suppressed_by in (is_contained, overlaps_higher_priority):
        candidates = [
            match
            for match in candidates
            if not any(is_suppressed_by(match, other) for other in candidates)
        ]
    return [match for match in candidates if rules[match[2]].label]


def assert_scan_is_exact(spark, rows, rules):
    scanned = scan_licenses(documents(spark, rows), rules).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        expected_matches = matches(row.text, rules)
        assert row.n_words == len(plain_words(row.text))
        assert [tuple(match) for match in row.matches] == expected_matches
        assert [
            detection[:3] for detection in row.detections
        ] == filter_labeled_matches(expected_matches, rules)


def test_notices_get_their_most_specific_label(spark):
    scanned = scan_licenses(documents(spark, enumerate(NOTICES)))
    assert dict(collect_tuples(scanned.select("text", "licenses"))) == NOTICES
    for row in scanned.collect():
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.licenses)


def test_keyword_prefilter_has_no_false_negatives(spark):
    examples = []
    patterns = [rule.pattern.replace("[^ ]+", "word") for rule in RULES]

    @settings(
        max_examples=6,
        deadline=None,
        suppress_health_check=HealthCheck,
        derandomize=True,
    )
    @given(st.tuples(*(st.from_regex(pattern, fullmatch=True) for pattern in patterns)))
    def collect_examples(texts):
        examples.extend(texts)

    collect_examples()
    assert len(RULES) > 200
    assert_scan_is_exact(
        spark, [*enumerate(set(examples)), *make_edge_case_rows()], RULES
    )


def test_overlaps_are_resolved_by_containment_and_then_priority(spark):
    rules = [
        Rule("pair", 10, "a", "a b"),
        Rule("same pair", 10, "b", "a b"),
        Rule("run", 5, "b", "b(?: b)+ c"),
        Rule("strong", 90, "c", "c a"),
        Rule("single", 99, "b", "b"),
        Rule(None, 50, "d", "d (?:[^ ]+ ){0,3}?c"),
    ]
    rng = random.Random(6)
    rows = [(doc_id, " ".join(rng.choices("aabbbccd", k=60))) for doc_id in range(50)]
    assert_scan_is_exact(spark, rows, rules)


def test_job_counts_all_base_phrases_without_python_udfs_or_shuffle(spark, tmp_path):
    rows = [
        (1, "x CC-BY cc by-nc 4.0; GNU General Public License, version 3"),
        (2, None),
        (3, "All rights reserved. " * 20_000),
    ]
    result = jobs.license_scan(
        spark, write_tables(tmp_path, documents=documents(spark, rows))
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))
    assert_same_multiset(
        result,
        [
            (1, 14, 3, 1, 9, "cc-by,gpl", "cc-by,cc-by-nc,gpl,gpl-3.0", 0.75),
            (2, 0, 0, None, None, "", "", 0.0),
            (3, 60_000, 20_000, 0, 59_997, "reserved", "reserved", 0.6),
        ],
    )
