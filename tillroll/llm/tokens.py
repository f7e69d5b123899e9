"""Per-section token counts from a single tokenization of the whole document.

Encoding each section separately produces different tokens from those a model is trained on, and
counts that do not sum to the document total. Instead, each document is encoded once, and its tokens
are mapped to character spans and range-joined with the section spans.
"""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import lists, lengths_to_offsets, to_struct_array
from tillroll.llm.frames import map_text_column, share, with_struct_fields
from tillroll.sources import files

RANK_FILE = "byte_bpe_50k.tiktoken"

# The standard byte-level BPE split pattern. Whitespace is matched 65,536 characters at a time,
# because the regex engine overflows its stack on runs of millions of characters.
SPLIT_PATTERN = r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,65536}(?!\S)|\s+"

ATTRIBUTION_RULES = ("first", "last", "share")

_SECTION_FIELDS = "name: string, start: long, end: long"
_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\n*|\n+")


@dataclass
class Vocabulary:
    """A byte-level BPE vocabulary with one Base64-encoded token and its rank per line."""

    rank_lines: str
    _loaded: tuple[tiktoken.Encoding, np.ndarray] | None = None

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids, treating special tokens as ordinary text."""
        return self._load()[0].encode_to_numpy(text, disallowed_special=())

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each token.

        Spans overlap when a multi-byte character is split across tokens.
        """
        byte_offsets = lengths_to_offsets(self._load()[1][self.encode(text)])
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        byte_to_char = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return byte_to_char[byte_offsets[:-1]] - 1, byte_to_char[byte_offsets[1:] - 1]

    def _load(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        if self._loaded is None:
            pairs = map(str.split, self.rank_lines.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
            token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
            token_lengths[list(ranks.values())] = list(map(len, ranks))
            options = {
                "pat_str": SPLIT_PATTERN,
                "mergeable_ranks": ranks,
                "special_tokens": {},
            }
            self._loaded = tiktoken.Encoding("corpus", **options), token_lengths
        return self._loaded


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast a rank file, by default from the local directory ``TOKENIZER_DIR``."""
    path = path or files.join_path(
        f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}", RANK_FILE
    )
    return share(spark, Vocabulary(files.read_text(spark, path)))


def token_count(spark: SparkSession, vocabulary_path: str | None = None) -> Column:
    """Return the token count of the ``text`` column, or 0 for nulls."""
    return map_text_column(
        partial(_count_tokens, broadcast_vocabulary(spark, vocabulary_path)), "long"
    )


def token_ids(spark: SparkSession, vocabulary_path: str | None = None) -> Column:
    """Return the token ids of the ``text`` column, or an empty array for nulls."""
    return map_text_column(
        partial(_encode, broadcast_vocabulary(spark, vocabulary_path)), "array<int>"
    )


def attribute_tokens(
    docs: DataFrame,
    sections: Column | None = None,
    rule: str = "last",
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Add each document's ``n_tokens`` and its ``sections`` with per-section token counts.

    ``sections`` is an array of ``(name, start, end)`` in character offsets, as produced by
    :func:`concat_fields`. Sections may overlap or leave gaps, and are clipped to the text. A null
    bound defaults to that end of the text, and a null array has no sections. By default the first
    line is the ``title`` and each later line a ``paragraph``, including trailing line breaks.

    ``rule`` assigns a token that crosses a boundary to the section containing its ``first``
    character, to the one containing its ``last`` (so a leading space does not move a word into the
    previous section), or to each in proportion to its ``share`` of characters. Under every rule,
    the counts of sections that partition a text sum to its total. Each section is returned with
    ``n_tokens`` and ``n_crossing``, the number of tokens that lie only partly inside it.

    Null text is treated as empty. Every row is counted independently and without truncation,
    regardless of its id. Other columns pass through unless a result column has the same name.
    Empty input gives empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {ATTRIBUTION_RULES}")
    attribute_batch = partial(
        _attribute_tokens,
        broadcast_vocabulary(docs.sparkSession, vocabulary_path),
        rule,
    )
    section_cols = (
        [] if sections is None else [sections.cast(f"array<struct<{_SECTION_FIELDS}>>")]
    )
    sections_type = (
        f"array<struct<{_SECTION_FIELDS}, n_tokens: double, n_crossing: long>>"
    )
    return_type = f"struct<n_tokens: long, sections: {sections_type}>"
    return with_struct_fields(
        docs, map_text_column(attribute_batch, return_type, *section_cols)
    )


def concat_fields(df: DataFrame, fields: list[str], separator: str = "\n") -> DataFrame:
    """Concatenate ``fields`` into ``text`` and record each field's span in ``sections``.

    Each span includes the field's trailing separator. Null fields are treated as empty.
    """
    parts = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    parts = [F.concat(part, F.lit(separator)) for part in parts[:-1]] + parts[-1:]
    sections, start = [], F.lit(0)
    for name, part in zip(fields, parts, strict=True):
        end = start + F.length(part)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    concatenated = F.struct(
        F.concat(*parts).alias("text"), F.array(*sections).alias("sections")
    )
    return with_struct_fields(df, concatenated)


def tokens_within(
    spans: tuple[np.ndarray, np.ndarray],
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count attributed and boundary-crossing tokens per section, given sorted token spans."""
    starts, ends = spans
    n_started = [
        np.searchsorted(starts, bound) for bound in (section_starts, section_ends)
    ]
    n_ended = [
        np.searchsorted(ends, bound, "right")
        for bound in (section_starts, section_ends)
    ]
    n_overlapping = np.where(
        section_ends > section_starts, n_started[1] - n_ended[0], 0
    )
    n_crossing = n_overlapping - np.maximum(n_ended[1] - n_started[0], 0)
    if rule == "first":
        return n_started[1] - n_started[0], n_crossing
    n_before = [count.astype(float) for count in n_ended]
    if rule == "share":
        for bound, total, first, stop in zip(
            (section_starts, section_ends), n_before, n_ended, n_started, strict=True
        ):
            # Tokens only overlap on split characters, so at most one crosses a given boundary.
            is_crossed = first < stop
            token_idx = first[is_crossed]
            total[is_crossed] += (bound[is_crossed] - starts[token_idx]) / (
                ends[token_idx] - starts[token_idx]
            )
    return n_before[1] - n_before[0], n_crossing


def _decode_strings(column: pa.Array) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in column.cast(pa.binary()).to_pylist()
    ]


def _count_tokens(vocabulary: Broadcast, column: pa.Array) -> pa.Array:
    return pa.array(
        [len(vocabulary.value.encode(text)) for text in _decode_strings(column)],
        pa.int64(),
    )


def _encode(vocabulary: Broadcast, column: pa.Array) -> pa.Array:
    encoded = [vocabulary.value.encode(text) for text in _decode_strings(column)]
    return lists(np.concatenate(encoded).astype(np.int32), list(map(len, encoded)))


def _attribute_tokens(
    vocabulary: Broadcast, rule: str, column: pa.Array, given: pa.Array | None = None
) -> pa.Array:
    """Attribute tokens to sections, using batch-wide offsets so one join covers all texts."""
    texts = _decode_strings(column)
    lengths = np.array([len(text) for text in texts], np.int64)
    text_offsets = lengths_to_offsets(lengths)[:-1]
    spans = [vocabulary.value.spans(text) for text in texts]
    n_tokens = np.array([len(starts) for starts, _ in spans], np.int64)
    token_shift = np.repeat(text_offsets, n_tokens)
    batch_spans = tuple(
        np.concatenate(bounds) + token_shift for bounds in zip(*spans, strict=True)
    )

    sections = _find_paragraphs(texts) if given is None else given
    n_sections = pc.list_value_length(sections).fill_null(0).to_numpy()
    names, section_starts, section_ends = sections.flatten().flatten()
    text_length = np.repeat(lengths, n_sections)
    section_shift = np.repeat(text_offsets, n_sections)
    section_starts = np.clip(section_starts.fill_null(0).to_numpy(), 0, text_length)
    section_ends = np.clip(
        section_ends.fill_null(np.iinfo(np.int64).max).to_numpy(),
        section_starts,
        text_length,
    )

    token_counts, n_crossing = tokens_within(
        batch_spans, section_starts + section_shift, section_ends + section_shift, rule
    )
    section_stats = to_struct_array(
        name=names,
        start=section_starts,
        end=section_ends,
        n_tokens=token_counts.astype(float),
        n_crossing=n_crossing,
    )
    return to_struct_array(n_tokens=n_tokens, sections=lists(section_stats, n_sections))


def _find_paragraphs(texts: list[str]) -> pa.ListArray:
    spans_by_text = [
        [line.span() for line in _PARAGRAPH_PATTERN.finditer(text)] for text in texts
    ]
    spans = np.array(
        [span for text_spans in spans_by_text for span in text_spans], np.int64
    ).reshape(-1, 2)
    names = pa.array(["title", "paragraph"]).take((spans[:, 0] > 0).astype(np.int8))
    return lists(
        to_struct_array(name=names, start=spans[:, 0], end=spans[:, 1]),
        list(map(len, spans_by_text)),
    )
