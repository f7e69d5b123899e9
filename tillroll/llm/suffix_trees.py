"""Remove passages duplicated from earlier documents using a partitioned suffix tree.

Prefixes are extended one word at a time until the suffixes under each fit in memory, then packed
into groups whose subtrees are built independently (Mansour et al., "ERA", VLDB 2011). The tree is
sparse: it holds only the suffixes that start at a shared anchor, each with its left context. An
internal node is a right-maximal repeat. Partitioning its leaves by left context gives the maximal
repeats, and those at least one window long are attributed to their earliest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count as count_from

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
    find_runs,
    to_struct_array,
)
from tillroll.llm.blocks import BLOCK_BYTES, Blocks
from tillroll.llm.frames import Columns, make_table_builder
from tillroll.llm.texts import Texts, Words
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize

GROUP_BYTES = 4 << 20

_WORD_BYTES = 6
_NO_ID = np.iinfo(np.int64).max

# A suffix starts ``lead`` words into its segment; its first ``gram`` words are the anchor.
_SUFFIXES_SCHEMA = "block long, number int, first_id long, last_id long, lead int, gram int, content binary"
_MATCHES_SCHEMA = "block long, number int, skip int, count int, source_id long"
_RESULT_SCHEMA = (
    "text string, n_words long, "
    "removed_spans array<struct<start: long, end: long, source_id: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    *,
    block_bytes: int = BLOCK_BYTES,
    group_bytes: int = GROUP_BYTES,
    crowd: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Rows with the same id are not
    deduplicated against each other, and a null id sorts after all others.

    The passages and their trailing whitespace are removed from ``text``, which is otherwise
    unchanged; null stays null. Adds ``n_words``, the original word count, and ``removed_spans``:
    the maximal removed word ranges ``[start, end)``, each with the smallest ``source_id`` among
    its windows. Other columns pass through unless a result column has the same name. Empty input
    gives empty output. ``block_bytes``, ``group_bytes`` and ``crowd`` only affect partitioning.
    """
    blocks = Blocks.of(docs, block_bytes)
    n_words = blocks.n_bytes / _WORD_BYTES
    segmenter, answers = fit_segmenter(
        blocks, _word_symbols, n_words, window, [(window + 2) // 3], crowd
    )

    suffixes = materialize(
        blocks.join(answers, partial(_build_suffix_rows, segmenter), _SUFFIXES_SCHEMA),
        "zstd",
    )
    to_matches_table = make_table_builder(_MATCHES_SCHEMA)
    matches = (
        assign_prefix_groups(suffixes, group_bytes)
        .groupBy("group")
        .applyInArrow(
            lambda group: to_matches_table(_search_group(group, window)),
            _MATCHES_SCHEMA,
        )
    )
    messages = answers.unionByName(matches, allowMissingColumns=True)
    return blocks.annotate(
        messages, partial(_remove_repeated_spans, segmenter), _RESULT_SCHEMA
    )


def assign_prefix_groups(suffixes: DataFrame, group_bytes: int) -> DataFrame:
    """Add a ``group`` column that buckets suffixes by prefix, about ``group_bytes`` per group.

    A prefix whose suffixes exceed half that size is extended by one word. Extension stops at the
    end of the anchor, since the segmenter bounds the number of distinct segments per anchor.
    """
    words = F.split(F.col("content").cast("string"), " ")
    prefix = F.xxhash64(F.slice(words, F.col("lead") + 1, F.col("depth")))
    total_bytes = F.sum(F.octet_length("content"))
    n_groups = (suffixes.agg(total_bytes).first()[0] or 0) // group_bytes + 1

    prefixed = suffixes.withColumn("depth", F.lit(1)).withColumn("prefix", prefix)
    for depth in count_from(1):
        can_extend = (F.col("depth") == depth) & (F.col("gram") > depth)
        prefix_sizes = (
            prefixed.filter(can_extend)
            .groupBy("prefix")
            .agg(total_bytes.alias("bytes"))
        )
        oversized = materialize(prefix_sizes.filter(F.col("bytes") > group_bytes // 2))
        if oversized.isEmpty():
            break
        prefixed = (
            lookup(prefixed, oversized, "prefix", "left")
            .withColumn("grows", can_extend & F.col("bytes").isNotNull())
            .withColumn("depth", F.col("depth") + F.col("grows").cast("int"))
            .withColumn(
                "prefix", F.when(F.col("grows"), prefix).otherwise(F.col("prefix"))
            )
            .drop("bytes", "grows")
        )
    return prefixed.select(
        *suffixes.columns, F.pmod("prefix", F.lit(n_groups)).alias("group")
    )


class SuffixTree:
    """A suffix tree over a symbol matrix with one suffix per row, right-padded with 0.

    Stored as a suffix array (the leaves in sorted order) and an LCP array (each leaf's longest
    common prefix with the previous one). The leaves under an internal node are thus contiguous
    (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004).
    """

    def __init__(self, suffixes: np.ndarray) -> None:
        sort_keys = suffixes.astype(">u4").view(f"S{4 * suffixes.shape[1]}")[:, 0]
        self.leaves = np.argsort(sort_keys)
        ordered = suffixes[self.leaves]
        is_match = (ordered[1:] == ordered[:-1]) & (ordered[1:] > 0)
        self.branch_depths = np.append(
            0, np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
        )

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of each suffix's highest ancestor with string depth at least ``depth``."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branch_depths < depth)
        return node_ids


def _word_symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    return words.hashes(), words.offsets


def _extract_pieces(
    sieve: AnchorSegmenter, words: Words, answers: pa.Table
) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    segments = sieve.shared_pieces((words.hashes(), words.offsets), answers)
    last_word = segments["first"] + segments["count"] + sieve.window - 2
    spans = zip(
        words.starts[segments["first"]].tolist(),
        words.ends[last_word].tolist(),
        strict=True,
    )
    contents = (b" ".join(words.data[start:end].split()) for start, end in spans)
    return segments, *deduplicate_segments(contents)


def _get_doc_ids(documents: pa.Table) -> np.ndarray:
    return documents["doc_id"].fill_null(_NO_ID).to_numpy()


def _build_suffix_rows(
    sieve: AnchorSegmenter, block: int, documents: pa.Table, answers: pa.Table
) -> Columns:
    """Return a block's distinct suffixes, each with the min and max doc id that contains it."""
    words = Texts.of(documents["text"]).words()
    segments, contents, first_idx, inverse_idx = _extract_pieces(sieve, words, answers)
    doc_ids = _get_doc_ids(documents)[
        np.searchsorted(words.offsets, segments["first"], "right") - 1
    ]
    first_id = doc_ids[first_idx]
    last_id = doc_ids[first_idx]
    np.minimum.at(first_id, inverse_idx, doc_ids)
    np.maximum.at(last_id, inverse_idx, doc_ids)
    return {
        "block": np.full(len(first_idx), block),
        "number": np.arange(len(first_idx)),
        "first_id": first_id,
        "last_id": last_id,
        "lead": (segments["anchor"] - segments["first"])[first_idx],
        "gram": segments["gram"][first_idx],
        "content": pa.array(contents, pa.binary()),
    }


def _search_group(group: pa.Table, window: int) -> Columns:
    """Find each segment's runs of windows that also occur in a doc id below its ``last_id``."""
    words = Texts.of(group["content"]).words()
    first_id, last_id, lead = (
        group[name].to_numpy() for name in ("first_id", "last_id", "lead")
    )
    window_counts = words.counts - window + 1
    offsets = lengths_to_offsets(window_counts)
    source_ids = np.empty(offsets[-1], np.int64)
    for n_left, leaves, repeat_ids in _iter_repeats(words, lead, window):
        earliest_ids = np.full(len(leaves), _NO_ID)
        np.minimum.at(earliest_ids, repeat_ids, first_id[leaves])
        source_ids[offsets[leaves] + lead[leaves] - n_left] = earliest_ids[repeat_ids]

    segment_ids = lengths_to_segment_ids(window_counts)
    run_starts, run_lengths = find_runs(segment_ids, source_ids)
    is_duplicate = source_ids[run_starts] < last_id[segment_ids[run_starts]]
    run_starts, segment_ids = (
        run_starts[is_duplicate],
        segment_ids[run_starts[is_duplicate]],
    )
    return {
        "block": group["block"].take(segment_ids),
        "number": group["number"].take(segment_ids),
        "skip": run_starts - offsets[segment_ids],
        "count": run_lengths[is_duplicate],
        "source_id": source_ids[run_starts],
    }


def _iter_repeats(
    words: Words, lead: np.ndarray, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Walk up the tree from depth ``window``, adding one word of left context per step.

    Yields the left context length, the leaves with enough words on both sides to fill the window,
    and a repeat id per leaf. Leaves share an id when both their node and left context match.
    """
    symbols = np.append(words.column().dictionary_encode().indices.to_numpy() + 1, 0)
    anchors = words.offsets[:-1] + lead
    suffix_lengths = words.counts - lead
    positions = np.arange(window)
    tree = SuffixTree(
        symbols[
            np.where(
                positions < suffix_lengths[:, None], anchors[:, None] + positions, -1
            )
        ]
    )

    context_ids = np.zeros(len(lead), np.int64)
    for n_left in range(int(lead.max()) + 1):
        if n_left:
            context_ids = _dictionary_encode(
                context_ids << 32
                | symbols[np.where(lead >= n_left, anchors - n_left, -1)]
            )
        leaves = np.flatnonzero((lead >= n_left) & (suffix_lengths >= window - n_left))
        yield n_left, leaves, _dictionary_encode(
            tree.nodes(window - n_left)[leaves] << 32 | context_ids[leaves]
        )


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _remove_repeated_spans(
    sieve: AnchorSegmenter, documents: pa.Table, mail: pa.Table
) -> Columns:
    texts = Texts.of(documents["text"])
    words = texts.words()
    answers, matches = split_messages(mail)
    segments, _, _, inverse_idx = _extract_pieces(sieve, words, answers)
    starts, ends, match_idx = locate_matches(
        segments, inverse_idx, matches, sieve.window
    )
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    source_ids = matches["source_id"].to_numpy()[match_idx]
    is_duplicate = source_ids < _get_doc_ids(documents)[rows]
    starts, ends, rows, source_ids = (
        array[is_duplicate] for array in (starts, ends, rows, source_ids)
    )

    first_idx, ends = merge_spans(starts, ends, rows)
    starts, rows, source_ids = (
        starts[first_idx],
        rows[first_idx],
        np.minimum.reduceat(source_ids, first_idx),
    )
    next_word_starts = np.append(words.starts, len(texts.data))[ends]
    deduplicated = texts.without(
        words.starts[starts], np.minimum(next_word_starts, texts.offsets[rows + 1])
    )
    doc_offsets = words.offsets[rows]
    spans = to_struct_array(
        start=starts - doc_offsets, end=ends - doc_offsets, source_id=source_ids
    )
    return {
        "text": pc.if_else(
            documents["text"].is_valid(), deduplicated.view(pa.string()), None
        ),
        "n_words": words.counts,
        "removed_spans": lists(spans, np.bincount(rows, minlength=len(documents))),
    }
