"""Test benchmark contamination detection against a brute-force sliding-window search."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    assert_same_multiset,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    plain_words,
    generate_random_text,
    flags_to_spans,
    run_reference_query,
)
from tests.support import assert_same_table, create_df
from tillroll.llm import jobs
from tillroll.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def contains(doc_window, probe, containment):
    ngram_size = min(len(probe), 4)
    starts = range(len(probe) - ngram_size + 1)
    probe_ngrams, doc_ngrams = (
        [words[i : i + ngram_size] for i in starts] for words in (probe, doc_window)
    )
    tolerance = len(probe_ngrams) - math.ceil(
        Fraction(str(containment)) * len(probe_ngrams)
    )
    matched = [
        ngram in doc_ngrams[max(i - tolerance, 0) : i + tolerance + 1]
        for i, ngram in enumerate(probe_ngrams)
    ]
    return sum(matched) >= len(probe_ngrams) - tolerance


def brute_force_contamination(rows, items, window, containment):
    probes = []
    for item_id, text in items:
        words = plain_words(text)
        size = min(window or len(words), len(words))
        probes += [
            (item_id, words[start : start + size])
            for start in range(len(words) - size + 1)
            if size
        ]
    for doc_id, text in rows:
        words, item_ids = plain_words(text), set()
        hit_mask = [False] * len(words)
        for item_id, probe in probes:
            vocabulary = set(probe)
            for start in range(len(words) - len(probe) + 1):
                doc_window = words[start : start + len(probe)]
                if not vocabulary.isdisjoint(doc_window) and contains(
                    doc_window, probe, containment
                ):
                    hit_mask[start : start + len(probe)] = [True] * len(probe)
                    item_ids.add(item_id)
        yield doc_id, len(words), sum(hit_mask), flags_to_spans(hit_mask), sorted(
            map(str, item_ids - {None})
        )


@pytest.mark.parametrize(("window", "containment"), [(10, 1.0), (None, 0.6)])
def test_matches_brute_force_on_edge_cases(spark, window, containment):
    rng = random.Random(5)
    question = generate_random_text(rng, 20)
    short_item = generate_random_text(rng, 6)
    words = question.split()
    items = [
        (9, question),
        (10, question),
        (9, question),
        (2, short_item),
        (3, "Two, words!"),
    ]
    items += [(4, None), (5, "?!"), (None, "one"), (6, " ".join("xyxxyyxyxyx"))]
    overlapping_texts = [
        question,
        f"{generate_random_text(rng, 9)} {', '.join(words[3:13]).title()}",
        " ".join(words[:9]),
        " ".join(words[9:18]),
        f"{apply_random_edits(rng, question, 1)} {short_item} {short_item} and {short_item}",
        " ".join(
            [
                generate_random_text(rng, 5),
                *words[:15],
                "inserted",
                *words[15:],
                generate_random_text(rng, 5),
            ]
        ),
    ]
    rows = make_edge_case_rows() + list(enumerate(overlapping_texts * 2, start=1000))
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)
    result = find_contamination(documents(spark, rows), benchmark, window, containment)
    assert_same_multiset(
        result.drop("text"), brute_force_contamination(rows, items, window, containment)
    )


def test_empty_benchmark_produces_no_hits(spark):
    result = find_contamination(
        documents(spark, [(1, "a b")]), create_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert_same_multiset(result, [(1, "a b", 2, 0, [], [])])


def test_job_matches_reference_query_with_auto_broadcast_disabled(
    spark, configure, sample_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = run_reference_query(sample_dir, "benchmark_hits")
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(jobs.decontamination(spark, sample_dir), expected)
