"""Test suffix arrays against ``sorted`` and byte deduplication against a brute-force reference."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_same_multiset,
    documents,
    make_edge_case_rows,
    read_sample_rows,
    flags_to_spans,
)
from tillroll.llm import jobs
from tillroll.llm.difference_cover import build_suffix_array
from tillroll.llm.suffix_arrays import remove_repeated_bytes


def brute_force_byte_dedup(rows, length):
    def get_ngrams(data):
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(ngram for _, data in encoded for ngram in get_ngrams(data))
    for doc_id, data in encoded:
        is_duplicate = np.zeros(len(data), bool)
        for start, ngram in enumerate(get_ngrams(data)):
            if counts[ngram] > 1:
                is_duplicate[start : start + length] = True
        yield doc_id, len(data), flags_to_spans(is_duplicate), np.frombuffer(
            data, np.uint8
        )[~is_duplicate].tobytes()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([1, 1, 1, 2, 2**40]), max_size=80))
def test_suffix_array_matches_sorted_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (200, {}),
        (200, {"block_bytes": 3_000, "shard_bytes": 20_000, "crowd": 2}),
        (24, {}),
    ],
    ids=["one block", "tiny blocks and shards", "short strings"],
)
def test_byte_dedup_matches_brute_force_on_edge_cases(spark, length, sizes):
    rows = make_edge_case_rows()
    result = remove_repeated_bytes(documents(spark, rows), length, **sizes)
    assert_same_multiset(result.drop("text"), brute_force_byte_dedup(rows, length))


def test_matches_can_overlap_but_not_cross_document_boundaries(spark):
    rows = [(1, "abc"), (2, "def"), (3, "xabcdefx"), (4, "zzzzzz"), (5, "yyyyyyy")]
    result = remove_repeated_bytes(documents(spark, rows).coalesce(1), 6)
    expected = [(1, b"abc"), (2, b"def"), (3, b"xabcdefx"), (4, b"zzzzzz"), (5, b"")]
    assert_same_multiset(result.select("doc_id", "kept_bytes"), expected)


def test_suffix_array_dedup_job_matches_brute_force_digests(spark, small_dir):
    reference = brute_force_byte_dedup(
        read_sample_rows(small_dir, "documents", "doc_id", "text"), 200
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference
    ]
    assert_same_multiset(jobs.suffix_array_dedup(spark, small_dir), expected)
