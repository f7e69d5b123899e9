"""Test cross-document passage deduplication against a brute-force n-gram index."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_same_multiset,
    documents,
    make_edge_case_rows,
    generate_random_text,
    spaced_words,
    flags_to_spans,
    run_reference_query,
)
from tests.support import assert_same_table, create_df, collect_tuples
from tillroll.llm import jobs
from tillroll.llm.suffix_trees import (
    SuffixTree,
    assign_prefix_groups,
    remove_repeated_passages,
)


def brute_force_passage_dedup(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in rows
    ]
    earliest_rank = {}
    for rank, _, text in ranked:
        for ngram in get_ngrams(spaced_words(text)):
            earliest_rank[ngram] = min(rank, earliest_rank.get(ngram, rank))
    for rank, doc_id, text in ranked:
        words = spaced_words(text)
        sources = [math.inf] * len(words)
        for start, ngram in enumerate(get_ngrams(words)):
            if earliest_rank[ngram] < rank:
                for position in range(start, start + window):
                    sources[position] = min(sources[position], earliest_rank[ngram])
        spans = flags_to_spans([source < math.inf for source in sources])
        spans = [
            span | {"source_id": min(sources[span["start"] : span["end"]])}
            for span in spans
        ]
        kept_words = [
            word
            for word, source in zip(words, sources, strict=True)
            if source == math.inf
        ]
        yield doc_id, len(words), spans, None if text is None else kept_words


@pytest.mark.parametrize(
    ("window", "sizes"),
    [(13, {}), (13, {"block_bytes": 3_000, "group_bytes": 2_000, "crowd": 3}), (1, {})],
    ids=["one block", "tiny blocks and groups", "single words"],
)
def test_passage_dedup_matches_brute_force_on_edge_cases(spark, window, sizes):
    rows = make_edge_case_rows()
    result = remove_repeated_passages(documents(spark, rows), window, **sizes)
    kept_words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    actual = result.select("doc_id", "n_words", "removed_spans", kept_words)
    assert_same_multiset(actual, brute_force_passage_dedup(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (2, " Head\n\na  b\tc tail \n"),
        (3, "x a b c "),
        (4, "a b"),
        (5, "c d"),
    ]
    result = (
        remove_repeated_passages(documents(spark, rows), 3)
        .orderBy("doc_id")
        .select("text")
    )
    assert collect_tuples(result) == [
        ("a b c",),
        (" Head\n\ntail \n",),
        ("x ",),
        ("a b",),
        ("c d",),
    ]


def test_internal_nodes_group_suffixes_by_common_prefix():
    tree = SuffixTree(
        np.array([[1, 2, 3], [256, 0, 0], [1, 2, 4], [1, 2, 3], [256, 0, 0]])
    )

    def get_suffix_groups(depth):
        nodes = tree.nodes(depth)
        return sorted(np.flatnonzero(nodes == node).tolist() for node in set(nodes))

    assert get_suffix_groups(1) == [[0, 2, 3], [1, 4]]
    assert get_suffix_groups(3) == [[0, 3], [1], [2], [4]]


def test_skewed_prefix_is_extended_to_bound_group_size(spark):
    rng = random.Random(2)
    rows = [
        (1, 5, f"before of the {generate_random_text(rng, 4)}".encode())
        for _ in range(2_000)
    ]
    grouped = assign_prefix_groups(
        create_df(spark, "lead int, gram int, content binary", rows * 2), 10_000
    )
    sizes = grouped.groupBy("group").agg(F.sum(F.length("content")).alias("bytes"))
    assert sizes.agg(F.max("bytes")).first()[0] < 20_000
    assert grouped.distinct().count() == len(set(rows))


def test_substring_dedup_job_matches_reference_query(spark, sample_dir):
    expected = run_reference_query(sample_dir, "passages_of_earlier_documents")
    assert_same_table(jobs.substring_dedup(spark, sample_dir), expected)
