"""Co-locate identical windows of a corpus without shuffling every window.

A window's anchor is its n-gram with the lowest hash, with ties going to the leftmost
(Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Identical windows have the same anchor
at the same offset, and adjacent windows usually share an anchor. A text therefore splits into
segments, each a run of windows sharing one anchor, and a window can only be duplicated in a
segment with the same anchor.

A counting pass identifies unique anchors, whose segments are never shuffled. It also detects hot
anchors, such as boilerplate that appears in many different contexts. Their windows are segmented
again with longer n-grams, up to the full window, so that no anchor's group is too large for a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_segment_ids,
    portions,
    concat_ranges,
    find_runs,
    sliding_min,
)
from tillroll.llm.blocks import Blocks
from tillroll.llm.census import (
    TOKEN_MESSAGE_SCHEMA,
    TokenPartitioner,
    ballots,
    resolve_token_requests,
    lookup_token_responses,
)
from tillroll.llm.frames import Columns
from tillroll.llm.texts import Texts
from tillroll.sources.scratch import materialize

MAX_SEGMENTS_PER_ANCHOR = 2048

# A segment is ``count`` windows starting at symbol ``first``, anchored on the ``gram`` symbols at
# ``anchor``. ``token`` identifies that n-gram; ``variant`` distinguishes segments that share it.
SEGMENT_DTYPE = np.dtype(
    [(name, "i8") for name in "first count anchor gram token variant".split()]
)

_SHARED, _CROWDED = 1, 2
_LOCAL_HOT_ANCHOR = -1
_BLOCK_THRESHOLD_DIVISOR = 16
_SYMBOLS_IN_CACHE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)

Symbols = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class AnchorSegmenter:
    """Splits a block's symbols into segments, with one counting pass per n-gram size used."""

    window: int
    grams: Sequence[int]
    crowd: int
    censuses: tuple[TokenPartitioner, ...] = ()

    def shared_pieces(self, symbols: Symbols, responses: pa.Table) -> np.ndarray:
        """Return segments covering every window in the block that has a duplicate in the corpus."""
        return self._sort_out(symbols, responses, len(self.censuses))[0]

    def ballots(
        self, block_id: int, symbols: Symbols, responses: pa.Table | None
    ) -> Columns:
        """Build the block's token requests for the latest pass: distinct segments per anchor."""
        level = len(self.censuses) - 1
        _, starts, counts = self._sort_out(symbols, responses, level)
        segments = self._cut(symbols[0], starts, counts, level)
        order = np.lexsort((segments["variant"], segments["token"]))
        run_starts, n_copies = find_runs(
            segments["token"][order], segments["variant"][order]
        )
        distinct = segments[order[run_starts]]
        tokens = distinct["token"]
        values = distinct["variant"] << 1 | (n_copies > 1)

        # For an anchor that is already hot within the block, emit one entry, not one per segment.
        run_starts, n_variants = find_runs(tokens)
        is_hot = n_variants > max(1, self.crowd // _BLOCK_THRESHOLD_DIVISOR)
        values[run_starts[is_hot]] = _LOCAL_HOT_ANCHOR
        emit_indices = concat_ranges(run_starts, np.where(is_hot, 1, n_variants))
        return ballots(block_id, tokens[emit_indices], values[emit_indices])

    def decide(self, token_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Classify each anchor in a bucket as unique (0), ``_SHARED`` or hot (``_CROWDED``)."""
        is_shared = np.bincount(token_ids, 1 + (values & 1)) > 1
        if self.grams[len(self.censuses) - 1] == self.window:
            return is_shared * _SHARED
        pairs = np.sort(token_ids << 32 | (values >> 1).astype(np.uint32))
        is_hot = np.bincount(pairs[find_runs(pairs)[0]] >> 32) > self.crowd
        is_hot[token_ids[values == _LOCAL_HOT_ANCHOR]] = True
        return np.where(is_hot, _CROWDED, is_shared * _SHARED)

    def _sort_out(
        self, symbols: Symbols, responses: pa.Table | None, n_levels: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shared segments and unresolved window runs after ``n_levels`` passes."""
        values, offsets = symbols
        starts = offsets[:-1]
        counts = np.maximum(np.diff(offsets) - self.window + 1, 0)
        shared_segments = [np.empty(0, SEGMENT_DTYPE)]
        for level in range(n_levels):
            segments = self._cut(values, starts, counts, level)
            statuses = lookup_token_responses(segments["token"], responses)
            shared_segments.append(segments[statuses == _SHARED])
            starts, counts = (
                segments[name][statuses == _CROWDED] for name in ("first", "count")
            )
        return np.concatenate(shared_segments), starts, counts

    def _cut(
        self, values: np.ndarray, starts: np.ndarray, counts: np.ndarray, level: int
    ) -> np.ndarray:
        """Split runs of windows into segments, in batches that fit in the CPU cache."""
        n_chunks = -(-counts // _SYMBOLS_IN_CACHE)
        chunk_offsets = concat_ranges(0, n_chunks) * _SYMBOLS_IN_CACHE
        starts = np.repeat(starts, n_chunks) + chunk_offsets
        counts = np.minimum(
            np.repeat(counts, n_chunks) - chunk_offsets, _SYMBOLS_IN_CACHE
        )
        batches = portions(counts + self.window, _SYMBOLS_IN_CACHE)
        segments = [
            self._winnow(values, starts[batch], counts[batch], level)
            for batch in batches
        ]
        return np.concatenate([np.empty(0, SEGMENT_DTYPE), *segments])

    def _winnow(
        self, values: np.ndarray, starts: np.ndarray, counts: np.ndarray, level: int
    ) -> np.ndarray:
        n = self.grams[level]
        lengths = counts + self.window - 1
        positions = concat_ranges(starts, lengths)
        hashes = hash_ngrams(values[positions], n)
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        window_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        minimizers = sliding_min(indexed_hashes, self.window - n + 1)[window_starts]
        run_starts, run_lengths = find_runs(minimizers)
        start = window_starts[run_starts]
        anchor = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)

        sums = np.cumsum(hashes)
        checksums = (
            sums[start + run_lengths - 1 + self.window - n]
            - sums[start]
            + hashes[start]
        )
        segments = np.empty(len(run_starts), SEGMENT_DTYPE)
        segments["first"], segments["count"] = positions[start], run_lengths
        segments["anchor"], segments["gram"] = positions[anchor], n
        segments["token"] = self.censuses[level].tokens(hashes[anchor])
        segments["variant"] = checksums >> np.uint64(34)
        return segments


def fit_segmenter(
    blocks: Blocks,
    to_symbols: Callable[[Texts], Symbols],
    n_symbols: float,
    window: int,
    grams: Iterable[int],
    crowd: int = MAX_SEGMENTS_PER_ANCHOR,
) -> tuple[AnchorSegmenter, DataFrame]:
    """Run counting passes until no anchor has more than ``crowd`` distinct segments.

    ``to_symbols`` returns the symbols of a batch of texts and each text's start offset.
    ``n_symbols`` is the approximate corpus size in symbols. Returns the segmenter and the token
    responses it needs, keyed by block.
    """
    if window < 1:
        raise ValueError("a window needs at least one symbol")
    segmenter = AnchorSegmenter(
        window, sorted({max(1, n) for n in grams} | {window}), crowd
    )
    partitioner = responses = None
    for n in segmenter.grams:
        partitioner = TokenPartitioner.sized_for(
            2 * n_symbols / (window - n + 2), after=partitioner
        )
        segmenter = replace(segmenter, censuses=(*segmenter.censuses, partitioner))
        new_responses = materialize(
            resolve_token_requests(
                _emit_token_requests(blocks, to_symbols, segmenter, responses),
                segmenter.decide,
            )
        )
        responses = (
            new_responses if responses is None else responses.unionByName(new_responses)
        )
        if new_responses.filter(F.array_contains("values", _CROWDED)).isEmpty():
            break
    return segmenter, responses


def deduplicate_segments(
    contents: Iterable[bytes],
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the distinct contents, the first index of each, and every segment's content ID."""
    id_map: dict[bytes, int] = {}
    content_ids = np.fromiter(
        (id_map.setdefault(data, len(id_map)) for data in contents), np.int64
    )
    return list(id_map), np.unique(content_ids, return_index=True)[1], content_ids


def locate_matches(
    segments: np.ndarray, content_ids: np.ndarray, matches: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand matches ``(number, skip, count)`` to every segment whose content ID is ``number``.

    Returns the start offset, end offset and match index of each symbol span, sorted by start.
    """
    order = np.argsort(content_ids)
    matched_ids = matches["number"].to_numpy()
    lo, hi = (
        np.searchsorted(content_ids[order], matched_ids, side)
        for side in ("left", "right")
    )
    match_indices = lengths_to_segment_ids(hi - lo)
    starts = (
        segments["first"][order[concat_ranges(lo, hi - lo)]]
        + matches["skip"].to_numpy()[match_indices]
    )
    ends = starts + matches["count"].to_numpy()[match_indices] + window - 1
    start_order = np.argsort(starts)
    return starts[start_order], ends[start_order], match_indices[start_order]


def split_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a block's messages into token responses and matches."""
    return messages.filter(messages["keys"].is_valid()), messages.filter(
        messages["keys"].is_null()
    )


def _emit_token_requests(
    blocks: Blocks,
    to_symbols: Callable[[Texts], Symbols],
    segmenter: AnchorSegmenter,
    responses: DataFrame | None,
) -> DataFrame:
    def emit(
        block_id: int, documents: pa.Table, prev_responses: pa.Table | None = None
    ) -> Columns:
        return segmenter.ballots(
            block_id, to_symbols(Texts.of(documents["text"])), prev_responses
        )

    return (
        blocks.map(emit, TOKEN_MESSAGE_SCHEMA)
        if responses is None
        else blocks.join(responses, emit, TOKEN_MESSAGE_SCHEMA)
    )
