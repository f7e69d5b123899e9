"""Test word splitting, fingerprints and anchors against plain Python references."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, plain_words, generate_random_text, spaced_words
from tests.support import get_executed_plan
from tillroll.llm.anchors import fit_segmenter
from tillroll.llm.blocks import Blocks
from tillroll.llm.texts import NOT_ALPHANUMERIC, Texts, text_slices

TEXTS = st.lists(st.none() | st.text("aAb \n\x00é.", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_regex_and_respects_text_boundaries(texts):
    packed = Texts.of(pa.array(["cut off", *texts], pa.string())[1:])
    cases = (packed.words(), spaced_words), (
        packed.lowered().words(NOT_ALPHANUMERIC),
        plain_words,
    )
    for words, split in cases:
        expected = [word.encode() for text in texts for word in split(text)]
        assert words.column().to_pylist() == expected
        assert words.counts.tolist() == [len(split(text)) for text in texts]
        hashes = words.hashes().tolist()
        assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_words_with_different_suffixes_hash_differently():
    words = [
        "x" * 5000 + suffix
        for suffix in ("a", "b", "a" * 8 + "b" * 8, "b" * 8 + "a" * 8)
    ]
    assert len(set(Texts.of(pa.array(words)).words().hashes())) == len(words)


def test_duplicate_rows_are_split_across_blocks_without_shuffle(spark):
    blocks = Blocks.of(documents(spark, [(1, "same " * 200)] * 90), block_bytes=5_000)
    sizes = blocks.map(lambda _, rows: {"size": [len(rows)]}, "size long")
    assert "Exchange" not in get_executed_plan(sizes)
    assert tuple(sizes.selectExpr("sum(size)", "max(size)").first()) == (90, 5)


def test_distinct_segments_per_anchor_are_bounded(spark):
    rng = random.Random(1)
    phrase = generate_random_text(rng, 11)
    texts = [
        f"{generate_random_text(rng, 15)} {phrase} {generate_random_text(rng, 15)}"
        for _ in range(300)
    ]

    def to_symbols(packed):
        words = packed.words()
        return words.hashes(), words.offsets

    blocks = Blocks.of(documents(spark, enumerate(texts)), block_bytes=2_000)
    segmenter, lookup_df = fit_segmenter(
        blocks, to_symbols, 15_000, window=13, grams=[5], crowd=100
    )
    symbols = to_symbols(Texts.of(pa.array(texts)))
    variants = defaultdict(set)
    for segment in segmenter.shared_pieces(symbols, lookup_df.toArrow()):
        variants[segment["token"]].add(segment["variant"])
    assert len(segmenter.censuses) == 2
    assert np.max([len(group) for group in variants.values()], initial=0) <= 100


def test_slice_size_is_bounded_for_empty_texts():
    slices = list(text_slices(pa.array(["", None] * 500_000)))
    assert (
        slices[-1].stop == 1_000_000 and max(s.stop - s.start for s in slices) < 20_000
    )
