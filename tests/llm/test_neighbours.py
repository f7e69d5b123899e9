"""Test the posting-list vector index against exact nearest-neighbour search."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import read_sample_rows
from tests.support import create_df, collect_tuples
from tillroll.llm import jobs, neighbours
from tillroll.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from tillroll.llm.neighbours import ProbeConfig, build_index, search, tune_probing

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def check_and_compute_recall(result, rows, query_ids):
    """Validate ranks and scores, and return recall@10."""
    ids, points = (np.array(column) for column in zip(*rows, strict=True))
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(collect_tuples(result)):
        hits_by_query[query_id].append((score, vec_id))
        assert rank == len(hits_by_query[query_id])
    assert hits_by_query.keys() == set(query_ids)
    true_positives = 0
    for query_id, hits in hits_by_query.items():
        distances = dict(
            zip(ids, np.linalg.norm(points - points[ids == query_id], axis=1))
        )
        del distances[query_id]
        assert len(hits) == 10 and hits == sorted(hits)
        assert all(
            score == pytest.approx(distances[neighbour_id], rel=1e-12)
            for score, neighbour_id in hits
        )
        true_neighbours = sorted(
            distances, key=lambda neighbour_id: (distances[neighbour_id], neighbour_id)
        )[:10]
        true_positives += len(
            set(true_neighbours) & {neighbour_id for _, neighbour_id in hits}
        )
    return true_positives / (10 * len(hits_by_query))


def test_clusters_are_balanced_and_graph_finds_nearest_centroids():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6_000, 8)) + 20 * rng.integers(0, 2, (6_000, 1))
    graph = CentroidGraph.of(fit_balanced_centroids(points, 300))
    nearest = squared_distances(points, graph.centroids).argmin(axis=1)
    assert np.bincount(nearest).max() < 3 * 20
    assert (graph.nearest(points, 16)[0][:, 0] == nearest).mean() > 0.98
    assert sorted(graph.nearest(points[:1], 1_000)[0][0]) == list(range(300))


def test_pruned_search_maintains_recall_with_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3_000, 12)) + 3 * rng.normal(size=(30, 12)).repeat(100, 0)
    points[::3] = points[0]
    rows = list(enumerate(points.astype(np.float32).tolist()))
    vectors = create_df(spark, VECTORS_SCHEMA, rows)
    index = build_index(vectors, list_size=40)
    queries = vectors.filter("vec_id % 20 = 0")

    replica_counts = dict(collect_tuples(index.postings.groupBy("vec_id").count()))
    assert len(replica_counts) == 3_000 and 1 < max(replica_counts.values()) <= 4
    probe_config = tune_probing(index, queries, 10)
    assert probe_config.beam < len(index.sizes) and probe_config.measured_recall >= 0.96
    result = search(index, queries, 10, probe_config, tile_rows=200)
    assert check_and_compute_recall(result, rows, range(0, 3_000, 20)) >= 0.95


def test_duplicate_vectors_do_not_cause_all_pairs_comparison(spark, monkeypatch):
    vectors = create_df(
        spark, VECTORS_SCHEMA, [(vec_id, [1.0, 2.0]) for vec_id in range(600)]
    )
    monkeypatch.setattr(neighbours, "_best", lambda df, k: df)
    candidates = search(
        build_index(vectors), vectors, 3, ProbeConfig(1, 1.0), tile_rows=20
    )
    assert {vec_id for _, vec_id, _ in collect_tuples(candidates)} == {0, 1, 2, 3}


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (9, [1.0, 1.0]),
        (8, [1.0, -1.0]),
        (8, [1.0, 5.0]),
    ]
    rows += [
        (1, None),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [1.0, None]),
        (5, [1.0, math.nan]),
    ]
    rows += [(6, [-math.inf, 1.0]), (7, [1.0]), (None, [1.0, 0.0])]
    vectors = create_df(spark, VECTORS_SCHEMA, rows).withColumns(
        {"score": F.lit("x"), "list_id": F.lit(-1)}
    )
    result = search(build_index(vectors), vectors.filter("vec_id < 8"))
    assert sorted(collect_tuples(result)) == [(0, 1, 8, 1.0), (0, 2, 9, 1.0)]


def test_empty_table_has_no_neighbours(spark):
    vectors = create_df(spark, VECTORS_SCHEMA, [])
    assert search(build_index(vectors), vectors).isEmpty()


def test_job_meets_recall_target(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    result = jobs.nearest_neighbours(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        check_and_compute_recall(
            result, rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
        )
        >= 0.9
    )
