"""T-occurrence search and groups of near duplicates, against comparing all pairs."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_same_multiset,
    documents,
    apply_random_edits,
    lowered,
    make_edge_case_rows,
    generate_random_text,
    spaced_words,
    run_reference_query,
)
from tests.support import assert_same_table
from tillroll.llm import jaccard, jobs
from tillroll.llm.divide_skip import InvertedIndex
from tillroll.llm.jaccard import near_duplicate_groups
from tillroll.sources.scratch import materialize

SETS = st.sets(st.integers(0, 30), min_size=1)


def assert_groups_are_exact(spark, rows, shingle_size, threshold, **size_options):
    def build_shingles(words):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [build_shingles(spaced_words(lowered(text))) for _, text in rows]
    group_ids = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        if overlap and overlap >= Fraction(str(threshold)) * union_size:
            group_ids = [
                group_ids[i] if group_id == group_ids[j] else group_id
                for group_id in group_ids
            ]
    group_doc_pairs = [
        (group_id, doc_id)
        for group_id, (doc_id, _) in zip(group_ids, rows)
        if doc_id is not None
    ]
    min_id_by_group = dict.fromkeys(group_ids) | dict(
        sorted(group_doc_pairs, reverse=True)
    )

    result = materialize(
        near_duplicate_groups(
            documents(spark, rows), shingle_size, threshold, **size_options
        )
    )
    expected = [
        (row[0], len(shingles), min_id_by_group[group_id])
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]
    assert_same_multiset(
        result.select("doc_id", "n_shingles", "component_id"), expected
    )
    assert_same_multiset(
        result.filter("is_first").select("doc_id"), zip(min_id_by_group.values())
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(SETS, st.integers(1, 12), st.booleans()), min_size=1), SETS)
def test_search_returns_candidates_meeting_min_overlap(entries, query):
    sets, min_overlaps, candidate_mask = zip(*entries, strict=True)
    index = InvertedIndex(
        np.concatenate([sorted(tokens) for tokens in sets]), list(map(len, sets))
    )
    matches = index.search(
        np.array(sorted(query)), np.array(min_overlaps), np.array(candidate_mask)
    )
    assert list(matches) == [
        i
        for i, tokens in enumerate(sets)
        if candidate_mask[i] and len(tokens & query) >= min_overlaps[i]
    ]


def test_merge_skips_long_posting_lists_without_missing_matches():
    rng = np.random.default_rng(0)
    sets = [np.flatnonzero(rng.random(400) < rng.uniform(0.6, 1)) for _ in range(200)]
    index = InvertedIndex(np.concatenate(sets), list(map(len, sets)))
    matches = index.search(np.arange(400), np.full(200, 340), np.ones(200, bool))
    assert list(matches) == [i for i, tokens in enumerate(sets) if len(tokens) >= 340]


def test_groups_are_exact_for_edge_cases_and_pairs_near_threshold(spark):
    rng = random.Random(3)
    at_threshold = generate_random_text(rng, 23).split()
    below_threshold = generate_random_text(rng, 23).split()
    pairs = [at_threshold, at_threshold[:20], below_threshold, below_threshold[:19]]
    rows = make_edge_case_rows() + [
        (1000 + i, " ".join(words)) for i, words in enumerate(pairs)
    ]
    assert_groups_are_exact(spark, rows, 4, 0.85)


def test_groups_stay_connected_across_tiles(spark):
    rng = random.Random(4)
    original = generate_random_text(rng, 100)
    chain = [generate_random_text(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    # These variants combine a few shared edits, so they have no rare shingles. Only some are similar.
    word_options = [
        (word, generate_random_text(rng, 1))
        for word in generate_random_text(rng, 120).split()
    ]
    variants = [
        " ".join(
            options[i % 10 == 5 and rng.random() < 0.3]
            for i, options in enumerate(word_options)
        )
        for _ in range(120)
    ]
    texts = [
        original,
        *(apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(80)),
    ]
    texts += chain + variants
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    assert_groups_are_exact(
        spark, rows, 5, 0.8, block_bytes=20_000, tile_shingles=1_000
    )


def test_tiles_stay_small_for_many_near_duplicates_with_outliers(spark, monkeypatch):
    rng = random.Random(5)
    tile_sizes = []
    original_search = jaccard._search
    original = generate_random_text(rng, 100)
    outlier = apply_random_edits(rng, original, 3)
    texts = [original, *(apply_random_edits(rng, original, 1) for _ in range(500))]
    texts += [outlier, f"{outlier} more"]

    def search_spy(nodes, similarity, tile_assignments):
        tiles = tile_assignments.groupBy("leader", "part", "turn").count()
        tile_sizes.extend(tile["count"] for tile in tiles.collect())
        return original_search(nodes, similarity, tile_assignments)

    monkeypatch.setattr(jaccard, "_search", search_spy)
    assert_groups_are_exact(spark, list(enumerate(texts)), 5, 0.8)
    assert max(tile_sizes) < 120


def test_shared_edits_do_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    tile_sizes = []
    original_search = jaccard._search
    # Synthetic data: every copy has three edits, each shared with about a dozen other copies.
    original = generate_random_text(rng, 100).split()
    texts = [" ".join(original)]
    for _ in range(300):
        edits = {i: f"edit{rng.randrange(4)}" for i in rng.sample(range(5, 95, 5), 3)}
        texts.append(" ".join(edits.get(i, word) for i, word in enumerate(original)))

    def search_spy(nodes, similarity, tile_assignments):
        tiles = tile_assignments.groupBy("leader", "part", "turn").count()
        tile_sizes.extend(tile["count"] for tile in tiles.collect())
        return original_search(nodes, similarity, tile_assignments)

    monkeypatch.setattr(jaccard, "_search", search_spy)
    assert_groups_are_exact(spark, list(enumerate(texts)), 5, 0.8)
    assert max(tile_sizes) < 100


@settings(deadline=None)
@given(*[st.sets(st.integers(0, 300), min_size=1)] * 2)
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(left, right):
    shingles = np.array([*left, *right], np.uint64)
    sizes = np.array([len(left), len(right)])
    left_bitmap, right_bitmap = jaccard._parity_bitmaps(shingles, sizes)
    assert np.bitwise_count(left_bitmap ^ right_bitmap).sum() <= len(left ^ right)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(documents(spark, []), threshold=0)


def test_job_matches_reference_query(spark, sample_dir):
    expected = run_reference_query(sample_dir, "similar_document_groups")
    assert_same_table(jobs.jaccard_join(spark, sample_dir), expected)
