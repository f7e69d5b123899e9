"""Suffix array construction with the difference cover {1, 2} modulo 3 (DC3).

Based on Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (JACM 2006).
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.arrays import lengths_to_segment_ids, find_runs


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order for a sequence of positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    return _merge_suffixes(text, size, _sort_sample_suffixes(text, size))


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes that start at positions 1 or 2 modulo 3."""
    # The first half must end in a padded triple, or its suffixes would run into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _pack_sort_keys(
        _pack_sort_keys(text[sample], text[sample + 1]), text[sample + 2]
    )
    order = _argsort(triples)
    _, run_lengths = find_runs(triples[order])
    if len(run_lengths) < len(sample):
        ranks = np.empty(len(sample), np.int64)
        ranks[order] = lengths_to_segment_ids(run_lengths) + 1
        order = build_suffix_array(ranks)
    sample = sample[order]
    return sample[sample < size]


def _merge_suffixes(text: np.ndarray, size: int, sample: np.ndarray) -> np.ndarray:
    """Merge the non-sample suffixes into the sorted sample.

    Advancing any two suffixes by one or two symbols puts both in the sample, so sample ranks can
    break ties.
    """
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    pair_keys = _pack_sort_keys(text[:size], rank[1 : size + 1])
    triple_keys = _pack_sort_keys(
        _pack_sort_keys(text[:size], text[1 : size + 1]), rank[2 : size + 2]
    )

    non_sample = 3 * _argsort(pair_keys[::3])
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(non_sample))
    positions += np.searchsorted(pair_keys[sample[is_mod1]], pair_keys[non_sample])
    positions += np.searchsorted(triple_keys[sample[~is_mod1]], triple_keys[non_sample])

    suffixes = np.full(size, -1)
    suffixes[positions] = non_sample
    suffixes[suffixes < 0] = sample
    return suffixes


def _pack_sort_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack each pair of keys into one integer, preserving lexicographic order."""
    base = int(minor.max()) + 1
    if (int(major.max()) + 1) * base >= 2**63:
        major = np.unique(major, return_inverse=True)[1]
    return major * base + minor


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort keys, packing indices into the low bits for a much faster sort when both fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)
