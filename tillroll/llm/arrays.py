"""Vectorised building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every bit depends on all of them."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit fingerprint of every ``width`` consecutive symbols, by doubling the width."""
    hashes = symbols.astype(np.uint64, copy=False)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        factor = np.uint64(pow(int(GOLDEN_RATIO_64), covered, 2**64))
        hashes = hashes[:-step] * factor + hashes[step:]
        covered += step
    return mix64(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs in which no key changes."""
    is_head = np.zeros(len(keys[0]), bool)
    is_head[:1] = True
    for key in keys:
        is_head[1:] |= key[1:] != key[:-1]
    heads = np.flatnonzero(is_head)
    return heads, np.diff(heads, append=len(is_head))


def lookup_sorted_indices(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in a sorted array, or -1."""
    if not len(known):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[places] == wanted, places, -1)


def lookup_indices(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in any array, or -1. Faster when many values are wanted."""
    return pc.index_in(pa.array(wanted), pa.array(known)).fill_null(-1).to_numpy()


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join spans of a row that overlap or touch; returns each union's first span and its end.

    The spans are sorted by start, and rows follow one another on one axis.
    """
    reach = np.maximum.accumulate(ends)
    gaps = np.zeros(len(starts), np.int64)
    gaps[1:] = starts[1:] > reach[:-1]
    heads, lengths = find_runs(np.cumsum(gaps), rows)
    return heads, reach[heads + lengths - 1]


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``limit``, and never split an element."""
    heads, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise([*heads.tolist(), len(sizes)]))


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow list column from its values laid end to end."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow struct column from its fields."""
    return pa.record_batch(fields).to_struct_array()


def flatten_list_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The values of a list column, laid end to end."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list of a column."""
    return pc.list_value_length(column).to_numpy().astype(np.int64)
