"""Exact deduplication of long substrings using a sharded suffix array.

Suffixes that share their first ``length`` bytes have the same anchor, so partitioning the text by
anchor avoids any cross-shard comparison. Each shard is sorted with the difference-cover algorithm.
Suffixes with a long common prefix are then adjacent, so comparing adjacent suffixes finds all
duplicates (Lee et al., "Deduplicating training data makes language models better", ACL 2022).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.anchors import (
    MAX_SEGMENTS_PER_ANCHOR,
    AnchorSegmenter,
    deduplicate_segments,
    locate_matches,
    split_messages,
    fit_segmenter,
)
from tillroll.llm.arrays import (
    lists,
    merge_spans,
    lengths_to_offsets,
    lengths_to_segment_ids,
    portions,
    concat_ranges,
    find_runs,
    to_struct_array,
)
from tillroll.llm.blocks import BLOCK_BYTES, Blocks
from tillroll.llm.difference_cover import build_suffix_array
from tillroll.llm.frames import Columns, make_table_builder
from tillroll.llm.texts import Texts, text_bytes

SHARD_BYTES = 4 << 20

_SORT_BYTES = 1 << 16
_PIECES_SCHEMA = "block long, number int, token long, copies int, content binary"
_MATCHES_SCHEMA = "block long, number int, skip int, count int"
_RESULT_SCHEMA = "n_bytes long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    *,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    crowd: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once.

    Occurrences may be in the same document and may overlap. All of them are removed, so duplicate
    rows are emptied in every copy. Substrings never span documents, and nothing is removed from a
    text that is null or shorter than ``length``.

    Adds ``n_bytes``, ``removed_spans`` (the maximal removed ranges, as ``[start, end)``) and
    ``kept_bytes``, which is binary because a span boundary may split a multi-byte character.
    Other columns are preserved unless a result column replaces them. Empty input returns no rows.
    ``block_bytes``, ``shard_bytes`` and ``crowd`` (the segment limit per anchor) affect only how
    the work is partitioned, not the result.
    """
    blocks = Blocks.of(docs, block_bytes)
    ngram_sizes = (length // 6, length * 7 // 8)
    segmenter, shared_anchors = fit_segmenter(
        blocks, _byte_symbols, blocks.n_bytes, length, ngram_sizes, crowd
    )

    n_shared_anchors = shared_anchors.agg(F.sum(F.size("keys"))).first()[0] or 0
    n_shards = 2 * length * n_shared_anchors // shard_bytes + 1
    build_table = make_table_builder(_MATCHES_SCHEMA)
    matches = (
        blocks.join(
            shared_anchors, partial(_build_piece_rows, segmenter), _PIECES_SCHEMA
        )
        .withColumn("shard", F.pmod(F.xxhash64("token"), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: build_table(_search_shard(shard, length)), _MATCHES_SCHEMA
        )
    )
    messages = shared_anchors.unionByName(matches, allowMissingColumns=True)
    return blocks.annotate(
        messages, partial(_remove_repeated_spans, segmenter), _RESULT_SCHEMA
    )


def find_repeated_starts(texts: Texts, length: int) -> np.ndarray:
    """Return a mask, in text order, of the ``length``-byte substrings that occur more than once."""
    # A unique sentinel after each text stops common prefixes from extending into the next text.
    sentinels = 257 + np.arange(len(texts.lengths))
    symbols = np.insert(texts.codes.astype(np.int64) + 1, texts.offsets[1:], sentinels)
    counts = np.maximum(texts.lengths - length + 1, 0)
    starts = concat_ranges(texts.offsets[:-1], counts)
    substring_ids = np.full(len(symbols), -1)
    substring_ids[starts + lengths_to_segment_ids(counts)] = np.arange(len(starts))

    sorted_ids = substring_ids[build_suffix_array(symbols)]
    sorted_ids = sorted_ids[sorted_ids >= 0]
    prefixes = sliding_window_view(texts.codes, length)[starts[sorted_ids]].view(
        f"V{length}"
    )[:, 0]
    match_indices = np.flatnonzero(prefixes[1:] == prefixes[:-1])
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[sorted_ids[match_indices]] = is_repeated[
        sorted_ids[match_indices + 1]
    ] = True
    return is_repeated


def _byte_symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.codes, texts.offsets


def _extract_pieces(
    sieve: AnchorSegmenter, texts: Texts, answers: pa.Table
) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    segments = sieve.shared_pieces(_byte_symbols(texts), answers)
    starts = segments["first"]
    ends = segments["first"] + segments["count"] + sieve.window - 1
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return segments, *deduplicate_segments(
        texts.data[start:end] for start, end in spans
    )


def _build_piece_rows(
    sieve: AnchorSegmenter, block: int, documents: pa.Table, answers: pa.Table
) -> Columns:
    segments, contents, first_indices, content_ids = _extract_pieces(
        sieve, Texts.of(documents["text"]), answers
    )
    return {
        "block": np.full(len(first_indices), block),
        "number": np.arange(len(first_indices)),
        "token": segments["token"][first_indices],
        "copies": np.bincount(content_ids),
        "content": pa.array(contents, pa.binary()),
    }


def _search_shard(shard: pa.Table, length: int) -> Columns:
    """Find the runs of repeated substrings in each segment of a shard."""
    shard = shard.sort_by("token")
    encoded = shard["content"].combine_chunks().dictionary_encode()
    contents = encoded.dictionary
    content_ids = encoded.indices.to_numpy()
    sizes = text_bytes(contents)
    counts = sizes - length + 1
    offsets = lengths_to_offsets(counts)

    # Duplicate segments enter the suffix array once; anchors with one distinct segment skip it.
    is_repeated = np.repeat(
        np.bincount(content_ids, shard["copies"].to_numpy()) > 1, counts
    )
    anchor_keys = shard["token"].to_numpy()[
        np.unique(content_ids, return_index=True)[1]
    ]
    run_starts, n_segments = find_runs(anchor_keys)
    anchor_bytes = np.add.reduceat(sizes, run_starts)
    run_starts, anchor_bytes, n_segments = (
        array[n_segments > 1] for array in (run_starts, anchor_bytes, n_segments)
    )
    for anchor_batch in portions(anchor_bytes, _SORT_BYTES):
        batch_indices = concat_ranges(
            run_starts[anchor_batch], n_segments[anchor_batch]
        )
        batch_mask = find_repeated_starts(
            Texts.of(contents.take(batch_indices)), length
        )
        is_repeated[
            concat_ranges(offsets[batch_indices], counts[batch_indices])
        ] |= batch_mask

    segment_ids = lengths_to_segment_ids(counts[content_ids]).astype(np.int32)
    is_repeated = is_repeated[concat_ranges(offsets[content_ids], counts[content_ids])]
    run_starts, run_lengths = find_runs(segment_ids, is_repeated)
    run_starts, run_lengths = (
        run_starts[is_repeated[run_starts]],
        run_lengths[is_repeated[run_starts]],
    )
    return {
        "block": shard["block"].take(segment_ids[run_starts]),
        "number": shard["number"].take(segment_ids[run_starts]),
        "skip": run_starts
        - lengths_to_offsets(counts[content_ids])[segment_ids[run_starts]],
        "count": run_lengths,
    }


def _remove_repeated_spans(
    sieve: AnchorSegmenter, documents: pa.Table, mail: pa.Table
) -> Columns:
    texts = Texts.of(documents["text"])
    shared_anchors, matches = split_messages(mail)
    segments, _, _, content_ids = _extract_pieces(sieve, texts, shared_anchors)
    starts, ends, _ = locate_matches(segments, content_ids, matches, sieve.window)
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    first_indices, ends = merge_spans(starts, ends, row_indices)
    starts = starts[first_indices]
    row_indices = row_indices[first_indices]
    spans = to_struct_array(
        start=starts - texts.offsets[row_indices], end=ends - texts.offsets[row_indices]
    )
    return {
        "n_bytes": texts.lengths,
        "removed_spans": lists(
            spans, np.bincount(row_indices, minlength=len(documents))
        ),
        "kept_bytes": texts.without(starts, ends),
    }
