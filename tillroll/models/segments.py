"""Customer segmentation by k-means clustering on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.insights.customers import compute_rfm_values
from tillroll.models.regression import steady
from tillroll.shop import Shop

SEGMENTS = 5
SEED_POINTS = 10_000

_MEASURES = ("recency_days", "order_count", "total_spend")
_AXES = ("x", "y", "z")
_KMEANS_RESTARTS = 4
_MAX_ITERATIONS = 50
# Stop once at most this fraction of buyers changes cluster in an iteration.
_CONVERGENCE_TOLERANCE = 0.005


def segment_buyers(
    shop: Shop, num_segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign each known buyer a segment, numbered from 1 by ascending mean spend.

    Segments are k-means clusters of the log-transformed, standardised RFM values. Centroids are
    initialised from a sample of at most ``SEED_POINTS`` points, then refined on all buyers.
    """
    rfm_df = compute_rfm_values(shop)
    features_df = rfm_df.withColumns(_standardise_features(rfm_df))
    centroids = _init_centroids(features_df, num_segments, seed)
    clustered = features_df.withColumn(
        "cluster", _run_lloyd_iterations(features_df, centroids)
    )
    avg_spend = (
        clustered.groupBy("cluster").agg(F.sum("cents") / F.count("*")).collect()
    )
    by_spend = [
        cluster
        for _, cluster in sorted((spend, cluster) for cluster, spend in avg_spend)
    ]
    segment = F.array_position(F.lit(by_spend).cast("array<bigint>"), F.col("cluster"))
    return clustered.select(
        "customer_id", *_MEASURES, segment.cast("int").alias("segment")
    )


def _standardise_features(rfm_df: DataFrame) -> dict[str, Column]:
    """Return z-score expressions for the log-transformed RFM values; constant features become 0."""
    log_cols = [F.log1p(measure) for measure in _MEASURES]
    aggs = (
        F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
        for col in log_cols
    )
    stats = rfm_df.agg(*aggs).first()
    return {
        axis: (col - steady(mean)) / steady(stddev) if has_variance else F.lit(0.0)
        for axis, col, (mean, stddev, has_variance) in zip(
            _AXES, log_cols, stats, strict=True
        )
    }


def _init_centroids(features_df: DataFrame, k: int, seed: int) -> np.ndarray:
    """Return the best centroids of several k-means++ runs on a priority sample of distinct points.

    Points shared by many buyers are always sampled; the other sampled points are reweighted to
    represent those left out.
    """
    uniform_hash = (
        F.pmod(F.xxhash64(F.lit(seed), *_MEASURES), F.lit(2**53)) + 1
    ) / 2**53
    sample_table = (
        features_df.groupBy(*_MEASURES, *_AXES)
        .count()
        .select(*_AXES, "count", (F.col("count") / uniform_hash).alias("priority"))
        .orderBy(F.desc("priority"), *_AXES)
        .limit(SEED_POINTS)
        .toArrow()
    )
    if not len(sample_table):
        return np.zeros((1, len(_AXES)))
    sample = np.column_stack([sample_table[axis].to_numpy() for axis in _AXES])
    weights = np.maximum(
        sample_table["count"].to_numpy(), sample_table["priority"][-1].as_py()
    )
    rng = np.random.default_rng(seed)
    runs = [_run_kmeans(sample, weights, k, rng) for _ in range(_KMEANS_RESTARTS)]
    return min(runs, key=lambda run: run[0])[1]


def _run_kmeans(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialisation and return ``(inertia, centroids)``."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (sample[:, [axis]] - centroids[:, axis]) ** 2 for axis in range(len(_AXES))
        )

    centroids, init_weights = np.empty((0, len(_AXES))), weights
    while len(centroids) < k and init_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(sample, p=init_weights / init_weights.sum())]
        )
        init_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        new_centroids = (
            member_weights @ sample / member_weights.sum(axis=1, keepdims=True)
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _run_lloyd_iterations(df: DataFrame, centroids: np.ndarray) -> Column:
    """Run exact Lloyd iterations over all points and return the cluster assignment expression.

    Iteration stops when few enough points are reassigned, or before a cluster would become empty.
    Sums use decimals so that the result does not depend on summation order.
    """
    cluster = prev_cluster = _nearest_centroid(centroids)
    sums = [F.sum(F.col(axis).cast("decimal(24,15)")).alias(axis) for axis in _AXES]
    for iteration in range(_MAX_ITERATIONS):
        grouped = df.withColumns({"cluster": cluster, "earlier": prev_cluster}).groupBy(
            "cluster"
        )
        num_reassigned = F.count_if(F.col("cluster") != F.col("earlier")).alias("moved")
        stats = sorted(
            grouped.agg(F.count("*").alias("n"), num_reassigned, *sums).collect()
        )
        if len(stats) < len(centroids):
            return prev_cluster
        if iteration and sum(
            row.moved for row in stats
        ) <= _CONVERGENCE_TOLERANCE * sum(row.n for row in stats):
            break
        centroids = np.array(
            [[float(row[axis]) / row.n for axis in _AXES] for row in stats]
        )
        cluster, prev_cluster = _nearest_centroid(centroids), cluster
    return cluster


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        diffs = (
            F.col(axis) - coord for axis, coord in zip(_AXES, centroid, strict=True)
        )
        return sum(diff * diff for diff in diffs)

    distances = F.array(*map(squared_distance, centroids.tolist()))
    return F.array_position(distances, F.array_min(distances))
