"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Based on Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches"
(ICDE 2008).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from tillroll.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    lookup_sorted_indices,
    find_runs,
)

# Cost of a binary search probe relative to a heap operation, as fitted in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Map each element of the concatenated input sets to the sorted IDs of sets containing it."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray) -> None:
        order = np.argsort(elements, kind="stable")
        run_starts, self._lengths = find_runs(elements[order])
        self._elements, self._offsets = elements[order[run_starts]], lengths_to_offsets(
            self._lengths
        )
        set_ids = lengths_to_segment_ids(sizes)[order]
        self._sets = memoryview(set_ids)
        # Pack the list ID into the high bits so one sorted array supports lookups in every list.
        self._postings = lengths_to_segment_ids(self._lengths) << 32 | set_ids

    def search(
        self, query: np.ndarray, min_overlap: np.ndarray, is_eligible: np.ndarray
    ) -> Iterator[int]:
        """Yield eligible sets that share at least their ``min_overlap`` elements with the query.

        Set IDs are yielded in ascending order. The caller may clear entries of ``is_eligible``
        during iteration to make the merge skip those sets as well.
        """
        if not is_eligible.any():
            return
        threshold = int(min_overlap[is_eligible].min())
        list_ids = lookup_sorted_indices(self._elements, query)
        list_ids = list_ids[list_ids >= 0]
        if len(list_ids) < threshold:
            return
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        max_length = self._lengths[list_ids[-1]]
        n_long = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(max_length) + 1))
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - n_long])
        long_lists = np.sort(long_lists) << 32

        for candidate, count in self._merge_skip(
            short_lists, threshold - n_long, is_eligible
        ):
            if count + n_long >= min_overlap[candidate]:
                count += np.count_nonzero(
                    lookup_sorted_indices(self._postings, long_lists | candidate) >= 0
                )
                if count >= min_overlap[candidate]:
                    yield candidate

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, is_eligible: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for each eligible set in at least ``threshold`` lists."""
        set_ids = self._sets
        cursors = zip(
            self._offsets[list_ids].tolist(),
            self._offsets[list_ids + 1].tolist(),
            strict=True,
        )
        heap = [(set_ids[pos], pos, end) for pos, end in cursors]
        heapify(heap)
        while len(heap) >= threshold:
            min_set_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_set_id:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                if is_eligible[min_set_id]:
                    yield min_set_id, len(popped)
                target = min_set_id + 1
            else:
                # No set ID below the head of the next list can reach the threshold.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = heap[0][0]
            if not is_eligible[target:].any():
                return
            target += int(is_eligible[target:].argmax())
            for _, pos, end in popped:
                if (pos := bisect_left(set_ids, target, pos, end)) < end:
                    heappush(heap, (set_ids[pos], pos, end))
