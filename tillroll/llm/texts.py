"""Columnar storage for texts and words in one byte buffer, avoiding per-item Python objects."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    portions,
    concat_ranges,
)

# Word separator bytes: ASCII whitespace, or all non-alphanumeric ASCII.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a batch of empty texts is bounded too.
ROW_BYTES = 64

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is the UTF-8 bytes ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data)[offsets[0] : offsets[-1]]), offsets - offsets[0]
        )

    @property
    def codes(self) -> np.ndarray:
        """The buffer viewed as a uint8 array."""
        return np.frombuffer(self.data, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def column(self) -> pa.Array:
        """Return the texts as a binary column."""
        return _to_binary_array(self.data, self.offsets).cast(pa.binary())

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def words(self, separators: bytes = WHITE_SPACE) -> Words:
        """Split each text into words: maximal runs of non-separator bytes."""
        table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(self.data.translate(table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts as a binary column with the given byte spans removed.

        Spans must be sorted and must not overlap or cross text boundaries.
        """
        retained_spans = zip(
            [0, *ends.tolist()], [*starts.tolist(), len(self.data)], strict=True
        )
        data = b"".join([self.data[start:end] for start, end in retained_spans])
        offsets = (
            self.offsets
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.offsets)]
        )
        return Texts(data, offsets).column()


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` starts with word ``offsets[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def column(self) -> pa.Array:
        """Return the words as a binary column."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return _to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def heads(self, size: int = 8) -> np.ndarray:
        """Pack the first ``size`` bytes (at most eight) of each word into an integer."""
        return self._eight_bytes(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = self.heads() + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunks = self._eight_bytes(
            self.starts[word_idx] + chunk_offsets,
            np.minimum(lengths[word_idx] - chunk_offsets, 8),
        )
        chunks = mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_word_idx] += np.add.reduceat(
            chunks, lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return mix64(hashes)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=1
        )
        return sliding_view[starts] & _LOW_BYTE_MASKS[lengths]


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count per text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return hash_ngrams(hashes, width)[concat_ranges(offsets[:-1], counts)], counts


def text_bytes(column: pa.Array) -> np.ndarray:
    """Return the byte length of each text in a column, or 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def text_slices(column: pa.Array) -> Iterator[slice]:
    """Split a column into slices of about a megabyte to keep intermediate arrays small."""
    return portions(text_bytes(column) + ROW_BYTES, SLICE_BYTES)


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
