"""Balanced clustering of a sample and graph-based approximate nearest-centroid search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPLIT_PASSES = 8
_NEIGHBOUR_EDGES = 16
_CELLS_PER_BATCH = 1 << 21


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances. Fast, but only as precise as the squared norms."""
    norms = np.einsum("ij,ij->i", points, points)[:, None] + np.einsum(
        "ij,ij->i", others, others
    )
    return np.maximum(norms - 2 * points @ others.T, 0)


def fit_balanced_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit centroids by bisecting k-means, splitting at quantiles that give equal-sized clusters."""
    if n_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    n_left = n_clusters // 2
    split_index = len(points) * n_left // n_clusters
    centred = points - points.mean(axis=0)
    direction = centred[np.einsum("ij,ij->i", centred, centred).argmax()]
    for _ in range(_SPLIT_PASSES):
        is_right = np.zeros(len(points), bool)
        is_right[np.argsort(centred @ direction, kind="stable")[split_index:]] = True
        direction = is_right @ centred
    halves = (points[~is_right], n_left), (points[is_right], n_clusters - n_left)
    return np.concatenate([fit_balanced_centroids(*half) for half in halves])


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph of centroids, with long-range links along the split order.

    The long-range links connect clusters so that every centroid is reachable.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build a graph from centroids in the order returned by :func:`fit_balanced_centroids`."""
        size, neighbours = len(centroids), []
        degree = min(_NEIGHBOUR_EDGES + 1, size)
        for batch in np.array_split(centroids, size * size // _CELLS_PER_BATCH + 1):
            nearest_first = np.argpartition(
                squared_distances(batch, centroids), degree - 1
            )
            neighbours.append(nearest_first[:, :degree].copy())
        node_ids = np.arange(size)[:, None]
        long_range_links = (node_ids + 2 ** np.arange(size.bit_length())) % size
        links = np.sort(np.column_stack([np.concatenate(neighbours), long_range_links]))
        links[:, 1:] = np.where(links[:, 1:] == links[:, :-1], node_ids, links[:, 1:])
        return cls(centroids, links.astype(np.int32))

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and distances of up to ``width`` centroids per point, by beam search."""
        size, dimension = self.centroids.shape
        cells = len(points) * max(size // 8, dimension * self.links.shape[1], 4 * width)
        batches = np.array_split(points, cells // _CELLS_PER_BATCH + 1)
        beams = [self._beam(batch, min(width, size)) for batch in batches]
        indices, distances = zip(*beams, strict=True)
        return np.concatenate(indices), np.concatenate(distances)

    def _beam(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Expand the nearest unexpanded centroid in each point's beam until none remain."""
        size = len(self.centroids)
        seeds = np.arange(0, size, int(size**0.5))
        beam = np.zeros((len(points), width), np.int64)
        distances = np.full(beam.shape, np.inf)
        is_open = np.zeros(beam.shape, bool)
        visited = np.zeros((len(points), size), bool)

        active = np.arange(len(points))
        candidates = seeds[
            squared_distances(points, self.centroids[seeds]).argmin(axis=1), None
        ]
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            row, link = np.nonzero(is_new)
            new_distances = np.full(candidates.shape, np.inf)
            deltas = self.centroids[candidates[row, link]] - points[active[row]]
            new_distances[row, link] = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))

            merged = [
                np.column_stack([old[active], new])
                for old, new in (
                    (distances, new_distances),
                    (beam, candidates),
                    (is_open, is_new),
                )
            ]
            best = np.argsort(merged[0], kind="stable")[:, :width]
            distances[active], beam[active], is_open[active] = (
                np.take_along_axis(array, best, axis=1) for array in merged
            )
            active = active[is_open[active].any(axis=1)]
            nearest_open = is_open[active].argmax(axis=1)
            is_open[active, nearest_open] = False
            candidates = self.links[beam[active, nearest_open]]
        return beam, distances
