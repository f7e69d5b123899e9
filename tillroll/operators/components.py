"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration maps every node to the minimum of itself and its neighbours under a new pseudo-random
order. This shrinks the graph by a constant factor in expectation, so even a long chain takes a
logarithmic number of iterations, each processing less data than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the graph defined by undirected edges ``(a, b)``.

    Each component is labelled with one of its nodes. Self-loops are ignored.
    """
    with scratch_scope(edges.sparkSession) as keep_result:
        contractions: list[DataFrame] = []
        edges = materialize(_deduplicate_edges(edges))
        while not edges.isEmpty():
            contractions.append(
                materialize(_select_representatives(edges, seed=len(contractions)))
            )
            for endpoint in ("a", "b"):
                edges = _relabel(edges, endpoint, contractions[-1])
            edges = materialize(_deduplicate_edges(edges))

        labels = edges.toDF("node", "component")
        for contraction in reversed(contractions):
            labels = _relabel(contraction, "component", labels)
        return keep_result(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges regardless of direction."""
    without_loops = edges.filter(F.col("a") != F.col("b"))
    canonical = without_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical.distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("lower"),
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("component"))
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined = lookup(df, mapping, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )
