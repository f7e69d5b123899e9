"""Finding benchmark text in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a probe: a set of shingles with their positions. If a stretch of
a document may lack ``slack`` of them, it still has one of any ``slack + 1``, so only that many are
joined: those that are rarest in the corpus (Xiao et al., "Efficient similarity joins for near
duplicate detection", WWW 2008). Length and position then leave few places for the stretch, and
these are verified word by word. The benchmark may be of any size; tasks get only a bitmap of it.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    hash_ngrams,
    lists,
    lengths_to_segment_ids,
    concat_ranges,
)
from tillroll.llm.frames import (
    Columns,
    map_texts,
    map_text_column,
    unused_column_name,
    with_struct_fields,
)
from tillroll.llm.texts import NOT_ALPHANUMERIC, Texts, Words
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize

BITMAP_BITS = 1 << 26

_PROBES_SCHEMA = (
    "item_id string, probe binary, n_words int, width int, tokens array<long>"
)
# ``context`` is the text around a shingle, which starts ``before`` words into it.
_SHINGLE_MATCHES_SCHEMA = "digest binary, token long, position long, doc_words long, before int, context binary"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int | None = 10,
    containment: float = 1.0,
    shingle_words: int = 4,
) -> DataFrame:
    """Mark the words of each document that a window of a benchmark item ``(item_id, text)`` hits.

    Words are runs of letters, digits and non-ASCII characters, with A to Z in lower case. A window
    is ``window`` consecutive words of an item; a shorter item, or any with ``window=None``, is one
    window. A stretch of as many document words is hit if it has the share ``containment`` of the
    window's shingles, each no further from its place than the number that may be missing. At 1.0
    that is a verbatim occurrence.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (maximal runs, from word ``start`` up to ``end``) and
    ``item_ids`` (distinct, as sorted strings). An item without words hits nothing; one without an
    id hits, but is not listed. An empty benchmark leaves every document clean. A null text has no
    words, and repeated rows or null ids are judged like any other.
    Other columns pass through unless a result column has their name; no rows give no rows.
    """
    if (
        not 0 < containment <= 1
        or shingle_words < 1
        or (window is not None and window < 1)
    ):
        raise ValueError(
            "sizes must be positive, and containment above 0 and at most 1"
        )
    items = benchmark.select(
        *(F.col(name).cast("string") for name in ("item_id", "text"))
    )
    windows = materialize(
        map_texts(items, partial(_build_probes, window, shingle_words), _PROBES_SCHEMA)
    )
    widths, longest = windows.agg(F.collect_set("width"), F.max("n_words")).first()

    digest = F.unhex(F.sha2(F.col("text").cast("string"), 256))
    texts = docs.select(digest.alias("digest"), F.col("text").cast("string"))
    prefixes = _select_probe_prefixes(
        windows, texts, widths, Fraction(containment).limit_denominator(10**6)
    )
    sight = partial(
        _extract_shingle_matches,
        _broadcast_token_bitmap(prefixes),
        widths,
        longest or 0,
    )
    sightings = map_texts(texts, sight, _SHINGLE_MATCHES_SCHEMA).distinct()
    hits = materialize(_verify_candidates(lookup(sightings, prefixes, "token")))

    found = materialize(
        lookup(
            _merge_hit_spans(hits), _aggregate_matched_items(hits, windows), "digest"
        )
    )
    counted = with_struct_fields(
        docs, F.struct(map_text_column(_count_words, "long").alias("n_words"))
    )
    return _join_findings(counted, digest, found)


def _join_findings(docs: DataFrame, digest: Column, found: DataFrame) -> DataFrame:
    """Give each document what was found under its digest, and the others empty findings."""
    key = unused_column_name(docs)
    nothing = {"n_hit": F.lit(0), "hit_spans": F.array(), "item_ids": F.array()}
    found = found.select(
        F.col("digest").alias(key), F.struct(*nothing).alias(f"{key}found")
    )
    fields = (
        F.coalesce(f"{key}found.{name}", none).alias(name)
        for name, none in nothing.items()
    )
    marked = docs.withColumn(key, digest).join(found, key, "left")
    return with_struct_fields(marked, F.struct(*fields)).drop(*found.columns)


def _select_probe_prefixes(
    windows: DataFrame, texts: DataFrame, widths: list[int], containment: Fraction
) -> DataFrame:
    """The rarest shingles of each different probe, with their ``offset`` and the ``slack``."""
    part, whole = containment.as_integer_ratio()
    slack = F.floor(F.size("tokens").cast("long") * (whole - part) / whole).cast("int")
    shingles = windows.dropDuplicates(["probe"]).select(
        "probe",
        "n_words",
        "width",
        slack.alias("slack"),
        F.posexplode("tokens").alias("offset", "token"),
    )
    count = partial(
        _count_candidate_shingles, _broadcast_token_bitmap(shingles), widths
    )
    frequencies = (
        map_texts(texts.select("text"), count, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("frequency"))
    )
    # A shingle that the corpus lacks comes first, and is then left out, as it can meet nothing.
    by_rarity = Window.partitionBy("probe").orderBy("frequency", "token", "offset")
    return materialize(
        lookup(shingles, frequencies, "token", "left")
        .withColumn("rank", F.row_number().over(by_rarity))
        .filter((F.col("rank") <= F.col("slack") + 1) & F.col("frequency").isNotNull())
        .drop("rank", "frequency")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """``(digest, start, end, probe)`` for each stretch that contains enough of its probe."""
    n_words, width, slack, start = map(F.col, ("n_words", "width", "slack", "start"))
    aligned, context_start = (
        F.col("position") - F.col(name) for name in ("offset", "before")
    )
    # The stretch lies within the document, holds the shingle, and has it near its own offset.
    lowest = F.greatest(F.lit(0), F.col("position") + width - n_words, aligned - slack)
    highest = F.least(F.col("doc_words") - n_words, F.col("position"), aligned + slack)

    def shingles_of(words: str) -> Column:
        places = F.sequence(F.lit(1), n_words - width + 1)
        return F.transform(places, lambda at: F.slice(words, at, width))

    def is_near_its_place(shingle: Column, offset: Column) -> Column:
        first = F.greatest(offset - slack, F.lit(0))
        return F.array_contains(
            F.slice("theirs", first + 1, offset + slack - first + 1), shingle
        )

    context, probe = (
        F.split(F.col(name).cast("string"), " ") for name in ("context", "probe")
    )
    contained = F.size(F.filter(shingles_of("probe_words"), is_near_its_place))
    return (
        candidates.filter(lowest <= highest)
        .withColumn("start", F.explode(F.sequence(lowest, highest)))
        .withColumn(
            "stretch",
            F.slice(context, (start - context_start + 1).cast("int"), n_words),
        )
        .withColumn("probe_words", probe)
        .withColumn("theirs", shingles_of("stretch"))
        # As a filter, the test would be inlined and split the texts again for every shingle.
        .withColumn(
            "hit",
            F.explode(F.when(contained > n_words - width - slack, F.array(start))),
        )
        .select("digest", "start", (start + n_words).alias("end"), "probe")
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """By digest, the maximal runs of hit words and their total length."""
    in_order = Window.partitionBy("digest").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        hits.groupBy("digest", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("run", F.count_if(F.col("start") > reached).over(in_order))
        .groupBy("digest", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("digest")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hit_spans"),
        )
    )


def _aggregate_matched_items(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """By digest, the items that any of its hits comes from."""
    sources = windows.select("probe", "item_id").distinct()
    return (
        lookup(hits.select("digest", "probe").distinct(), sources, "probe")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _broadcast_token_bitmap(tokens: DataFrame) -> Broadcast:
    """A set of fixed size that has all of a frame's tokens, and a few others."""
    bit = F.pmod("token", F.lit(BITMAP_BITS))
    masks = (
        tokens.groupBy(F.shiftright(bit, 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(token & 63)))").alias("mask"))
        .toArrow()
    )
    words = np.zeros(BITMAP_BITS // 64, "<i8")
    words[masks["word"].to_numpy()] = masks["mask"].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(words.view(np.uint8))


def _tokenize(column: pa.Array) -> Words:
    return Texts.of(column).lowered().words(NOT_ALPHANUMERIC)


def _count_words(column: pa.Array) -> pa.Array:
    return pa.array(_tokenize(column).counts)


def _join_word_ranges(words: Words, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """Ranges of words, with one space between two."""
    spaces = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))
    spans = zip(words.starts[first].tolist(), words.ends[end - 1].tolist(), strict=True)
    joined = [
        b" ".join(words.data[start:stop].translate(spaces).split())
        for start, stop in spans
    ]
    return pa.array(joined, pa.binary())


def _build_probes(
    window: int | None, shingle_words: int, items: pa.RecordBatch
) -> Columns:
    words = _tokenize(items["text"])
    sizes = words.counts if window is None else np.minimum(words.counts, window)
    counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
    item = lengths_to_segment_ids(counts)
    first = concat_ranges(words.offsets[:-1], counts)
    n_words = sizes[item]
    width = np.minimum(n_words, shingle_words)

    n_shingles = n_words - width + 1
    hashes = words.hashes()
    starts = concat_ranges(first, n_shingles)
    widths = np.repeat(width, n_shingles)
    tokens = np.empty(len(starts), np.uint64)
    for each in np.unique(width).tolist():
        tokens[widths == each] = hash_ngrams(hashes, each)[starts[widths == each]]
    return {
        "item_id": items["item_id"].take(item),
        "probe": _join_word_ranges(words, first, first + n_words),
        "n_words": n_words,
        "width": width,
        "tokens": lists(tokens.view(np.int64), n_shingles),
    }


def _find_candidate_shingles(
    bitmap: Broadcast, widths: list[int], words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the token of each shingle that the bitmap has."""
    hashes = words.hashes()
    places = [np.empty(0, np.int64)]
    tokens = [np.empty(0, np.int64)]
    for width in widths:
        every = hash_ngrams(hashes, width).view(np.int64)
        bit = every & (BITMAP_BITS - 1)
        at = np.flatnonzero(bitmap.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
        at = at[
            at + width <= words.offsets[np.searchsorted(words.offsets, at, "right")]
        ]
        places.append(at)
        tokens.append(every[at])
    return np.concatenate(places), np.concatenate(tokens)


def _count_candidate_shingles(
    bitmap: Broadcast, widths: list[int], docs: pa.RecordBatch
) -> Columns:
    _, tokens = _find_candidate_shingles(bitmap, widths, _tokenize(docs["text"]))
    return dict(
        zip(("token", "count"), np.unique(tokens, return_counts=True), strict=True)
    )


def _extract_shingle_matches(
    bitmap: Broadcast, widths: list[int], reach: int, docs: pa.RecordBatch
) -> Columns:
    words = _tokenize(docs["text"])
    at, tokens = _find_candidate_shingles(bitmap, widths, words)
    row = np.searchsorted(words.offsets, at, "right") - 1
    first = np.maximum(at - reach + 1, words.offsets[row])
    return {
        "digest": docs["digest"].take(row),
        "token": tokens,
        "position": at - words.offsets[row],
        "doc_words": words.counts[row],
        "before": at - first,
        "context": _join_word_ranges(
            words, first, np.minimum(at + reach, words.offsets[row + 1])
        ),
    }
