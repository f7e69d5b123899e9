"""Approximate nearest neighbour search over balanced posting lists.

Only the centroid graph is held in memory. The posting lists are stored as a table, and vectors
near a cluster boundary are replicated to the neighbouring lists. A query probes the lists whose
centroid distance is within a ratio of its nearest centroid distance (Chen et al., "SPANN", NeurIPS
2021). That ratio is calibrated against brute-force search to reach the target recall.

Vectors are ``(vec_id, embedding)`` rows; other columns are ignored. A row is excluded if its id is
null, or if its vector is null, is all zeros, has a null or non-finite component, or does not have
the most common dimension. Rows that share an id count as one candidate, at their minimum distance.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    flatten_list_column,
    lookup_indices,
    list_lengths,
    lists,
    lengths_to_segment_ids,
)
from tillroll.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from tillroll.llm.frames import Columns, bounded_sample, share, make_table_builder
from tillroll.operators.joins import lookup
from tillroll.operators.selection import first_per_key, top_per_group
from tillroll.session import shuffle_partitions
from tillroll.sources.scratch import materialize

log = logging.getLogger(__name__)

# Approximate number of postings, and of queries, that a task compares in one tile.
TILE_ROWS = 1024

_SAMPLED_PER_LIST = 8
_POSTING_BEAM = 16
_QUERY_BATCH_SIZE = 64
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PostingIndex:
    """An inverted vector index.

    ``postings`` has ``(list_id, vec_id, embedding)``; ``sizes`` counts the distinct ids per list.
    """

    graph: CentroidGraph
    vectors: DataFrame
    postings: DataFrame
    sizes: np.ndarray

    @property
    def dimension(self) -> int:
        """The embedding dimension."""
        return self.graph.centroids.shape[1]


@dataclass(frozen=True)
class ProbeConfig:
    """Probe up to ``beam`` nearest lists, within ``ratio`` times the nearest centroid distance."""

    beam: int
    ratio: float
    measured_recall: float | None = None


def build_index(
    vectors: DataFrame,
    list_size: int = 128,
    max_replicas: int = 4,
    max_distance_ratio: float = 1.1,
    sample_size: int = 65_536,
) -> PostingIndex:
    """Build an index by assigning each vector to its nearest posting lists.

    A vector goes to at most ``max_replicas`` lists, all within ``max_distance_ratio`` times its
    nearest centroid distance. One centroid per ``list_size`` vectors is fitted on a sample of at
    most ``sample_size`` vectors. The centroid count is capped at an eighth of the sample size;
    past that cap, the lists grow instead.
    """
    vectors = filter_valid_vectors(vectors)
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimension, n_vectors = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    vectors = vectors.filter(F.size("embedding") == dimension)

    sample_table = bounded_sample(vectors, sample_size, "vec_id", "embedding").toArrow()
    sample = np.unique(
        _to_matrix(sample_table["embedding"], dimension) if n_vectors else [[1.0]],
        axis=0,
    )
    n_lists = max(1, min(n_vectors // list_size, len(sample) // _SAMPLED_PER_LIST))
    graph = CentroidGraph.of(fit_balanced_centroids(sample, n_lists))

    def should_assign(_: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return (_distance_ratios(distances) <= max_distance_ratio) & (
            np.arange(distances.shape[1]) < max_replicas
        )

    beam = max(_POSTING_BEAM, max_replicas)
    postings = materialize(
        _assign_to_lists(vectors.distinct(), graph, beam, should_assign)
    )
    counts = postings.groupBy("list_id").agg(F.count_distinct("vec_id")).toArrow()
    sizes = np.bincount(*(column.to_numpy() for column in counts.columns), n_lists)
    return PostingIndex(graph, vectors, postings, sizes.astype(np.int64))


def tune_probing(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    max_queries: int = 256,
) -> ProbeConfig:
    """Find the cheapest probe settings that reach ``target_recall`` on the top ``k`` neighbours.

    Recall is measured against brute-force search on a sample of at most ``max_queries`` queries.
    """
    query_sample = bounded_sample(
        _prepare_queries(index, queries), max_queries, "vec_id"
    ).toArrow()
    ground_truth = (
        lookup(
            index.postings.drop("embedding"),
            materialize(_find_exact_neighbours(index, query_sample, k)),
            "vec_id",
        )
        .groupBy("query_id", "vec_id")
        .agg(F.collect_set("list_id").alias("lists"))
        .toArrow()
    )
    if not len(ground_truth):
        return ProbeConfig(_POSTING_BEAM, 1.0)
    query_indices = lookup_indices(
        query_sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    neighbour_indices = lengths_to_segment_ids(list_lengths(ground_truth["lists"]))
    list_ids = flatten_list_column(ground_truth["lists"])
    points = _to_matrix(query_sample["embedding"], index.dimension)
    beam = _POSTING_BEAM
    while True:
        nearest_lists, distances = index.graph.nearest(points, beam)
        ratios = np.full((len(points), len(index.sizes)), np.inf)
        np.put_along_axis(ratios, nearest_lists, _distance_ratios(distances), axis=1)
        required_ratios = np.full(len(ground_truth), np.inf)
        np.minimum.at(
            required_ratios,
            neighbour_indices,
            ratios[query_indices[neighbour_indices], list_ids],
        )
        # The beam may use half of the allowed recall loss, leaving the rest for ratio pruning.
        if np.isfinite(required_ratios).mean() >= (
            1 + target_recall
        ) / 2 or beam >= len(index.sizes):
            break
        beam *= 2
    ratio = float(np.quantile(required_ratios, target_recall, method="higher"))
    return ProbeConfig(beam, ratio, float(np.mean(required_ratios <= ratio)))


def search(
    index: PostingIndex,
    queries: DataFrame,
    k: int = 10,
    probe_config: ProbeConfig | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    Vectors with the query's own id are excluded. The score is the exact Euclidean distance, with
    ties broken by the smaller id. Queries are deduplicated by id, keeping the vector that sorts
    first. If ``probe_config`` is omitted, :func:`tune_probing` selects it. To handle skew, large
    lists and the queries of heavily probed lists are split into tiles without dropping any rows.
    An invalid query or an empty index produces no rows.
    """
    probe_config = probe_config or tune_probing(index, queries, k)
    log.info("searching %d lists with %s", len(index.sizes), probe_config)
    sizes = index.sizes

    def should_probe(list_ids: np.ndarray, distances: np.ndarray) -> np.ndarray:
        # Regardless of the ratio, probe up to the first list large enough to supply k results.
        has_enough = sizes[list_ids] > k
        return (_distance_ratios(distances) <= probe_config.ratio) | (
            np.cumsum(has_enough, axis=1) == has_enough
        )

    queries = _prepare_queries(index, queries)
    probes = materialize(
        _assign_to_lists(queries, index.graph, probe_config.beam, should_probe)
    )
    postings = _candidate_postings(index, k)
    tile_counts = [
        df.groupBy("list_id").agg(F.ceil(F.count("*") / tile_rows).alias(axis))
        for axis, df in (("rows", probes), ("columns", postings))
    ]
    grid = materialize(tile_counts[0].join(tile_counts[1], "list_id"))

    def group_by_tile(df: DataFrame, hash_axis: str, replicate_axis: str):
        # Safe to broadcast: the grid has one row per list, and the sample size caps the list count.
        return (
            df.join(F.broadcast(grid), "list_id")
            .withColumn(hash_axis, F.pmod(F.xxhash64("vec_id", "embedding"), hash_axis))
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)),
            )
            .repartition(shuffle_partitions(df), "list_id", "rows", "columns")
            .groupBy("list_id", "rows", "columns")
        )

    build_table = make_table_builder(_NEIGHBOURS_SCHEMA)
    dimension = index.dimension
    tiles = group_by_tile(probes, "rows", "columns").cogroup(
        group_by_tile(postings, "columns", "rows")
    )
    candidates = tiles.applyInArrow(
        lambda tile_queries, tile_postings: build_table(
            _find_nearest_neighbours(tile_queries, tile_postings, dimension, k)
        ),
        _NEIGHBOURS_SCHEMA,
    )
    return _best(candidates, k)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a finite, non-zero vector."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists(vector, lambda value: value != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _prepare_queries(index: PostingIndex, queries: DataFrame) -> DataFrame:
    valid_queries = filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimension
    )
    return first_per_key(valid_queries, ["vec_id"], ["embedding"])


def _candidate_postings(index: PostingIndex, k: int) -> DataFrame:
    """Return the postings that could be among the ``k`` nearest neighbours of a query.

    Among ids with identical vectors, only the ``k + 1`` smallest can win a tie. Pruning the rest
    avoids pairwise comparisons within large groups of duplicates without changing any result.
    """
    vector_hash = F.struct(
        *(F.xxhash64(F.lit(seed), "embedding") for seed in (1, 2))
    ).alias("vector")
    hashed_vectors = index.vectors.select(vector_hash, "vec_id").distinct()
    cutoffs = top_per_group(hashed_vectors, ["vector"], ["vec_id"], k + 1).filter(
        F.col("position") > k
    )
    cutoffs = materialize(cutoffs.select("vector", F.col("vec_id").alias("last_id")))
    with_cutoffs = lookup(
        index.postings.select("*", vector_hash), cutoffs, "vector", "left"
    )
    is_candidate = F.isnull("last_id") | (F.col("vec_id") <= F.col("last_id"))
    return with_cutoffs.filter(is_candidate).select(*index.postings.columns)


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    return distances / np.maximum(distances[:, :1], 1e-100)


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return flatten_list_column(column).astype(np.float64).reshape(-1, dimension)


def _assign_to_lists(
    vectors: DataFrame,
    graph: CentroidGraph,
    beam: int,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return a row per vector and ``list_id`` that ``predicate`` selects from its nearest lists."""
    broadcast_graph = share(vectors.sparkSession, graph)

    def select_list_ids(column):
        points = _to_matrix(column, broadcast_graph.value.centroids.shape[1])
        list_ids, distances = broadcast_graph.value.nearest(points, beam)
        is_selected = predicate(list_ids, distances)
        return lists(list_ids[is_selected].astype(np.int32), is_selected.sum(axis=1))

    selected_lists = F.arrow_udf(select_list_ids, "array<int>")("embedding")
    return vectors.withColumn("list_id", F.explode_outer(selected_lists))


def _find_exact_neighbours(index: PostingIndex, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a small set of queries in a single scan of all vectors."""
    build_table = make_table_builder(_NEIGHBOURS_SCHEMA)
    dimension = index.dimension

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from build_table(
                _find_nearest_neighbours(queries, pa.table(batch), dimension, k)
            ).to_batches()

    return _best(index.vectors.mapInArrow(search_batches, _NEIGHBOURS_SCHEMA), k)


def _best(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_per_group(deduplicated, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _find_nearest_neighbours(
    queries: pa.Table, postings: pa.Table, dimension: int, k: int
) -> Columns:
    """Shortlist by matrix product with a rounding tolerance, then rerank by exact distance."""
    ids = postings["vec_id"].to_numpy()
    points = _to_matrix(postings["embedding"], dimension)
    query_ids = queries["vec_id"].to_numpy()
    query_points = _to_matrix(queries["embedding"], dimension)
    # Extend the shortlist so that rows with duplicate ids do not displace other ids.
    cutoff_index = min(k + len(ids) - len(np.unique(ids)), len(ids)) - 1
    max_squared_norm = np.einsum("ij,ij->i", points, points).max(initial=0)

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, len(query_points) if len(ids) else 0, _QUERY_BATCH_SIZE):
        batch_ids = query_ids[start : start + _QUERY_BATCH_SIZE]
        batch = query_points[start : start + _QUERY_BATCH_SIZE]
        is_other_id = batch_ids[:, None] != ids
        approx_distances = np.where(
            is_other_id, squared_distances(batch, points), np.inf
        )
        tolerance = 1e-10 * (max_squared_norm + np.einsum("ij,ij->i", batch, batch))
        thresholds = (
            np.partition(approx_distances, cutoff_index, axis=1)[:, cutoff_index]
            + tolerance
        )
        for query_id, query, is_candidate in zip(
            batch_ids, batch, is_other_id & (approx_distances <= thresholds[:, None])
        ):
            distances = np.sqrt(np.square(points[is_candidate] - query).sum(axis=1))
            order = np.lexsort((ids[is_candidate], distances))[: cutoff_index + 1]
            results.append(
                (
                    np.full(len(order), query_id),
                    ids[is_candidate][order],
                    distances[order],
                )
            )
    columns = map(np.concatenate, zip(*results, strict=True))
    return dict(zip(("query_id", "vec_id", "score"), columns, strict=True))
