"""Find customers registered under multiple ids, using fuzzy name matching to allow for typos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.cleaning.feeds import UNKNOWN
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize

_SPELLING_KEY = ["state", "city", "name"]


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Return likely duplicates among clean customers, with each group's minimum id and size.

    Two customers match if they share a known city and state and their names are within edit
    distance 1, ignoring case. Groups are the connected components of these matches. Exact matches
    are collapsed into a single node first, so very common names add no extra pairs.
    """
    eligible_customers = customers.filter(
        (F.col("customer_name") != "")
        & ~F.col("city").isin("", UNKNOWN)
        & ~F.col("state").isin("", UNKNOWN)
    )
    normalized_customers = materialize(
        eligible_customers.select(
            "customer_id",
            "state",
            F.lower("city").alias("city"),
            F.lower("customer_name").alias("name"),
        )
    )
    nodes = materialize(
        normalized_customers.groupBy(*_SPELLING_KEY).agg(
            F.min("customer_id").alias("node"), F.count("*").alias("customers")
        )
    )
    duplicate_nodes = materialize(
        nodes.join(connected_components(_build_typo_edges(nodes)), "node", "left")
        .filter(F.isnotnull("component") | (F.col("customers") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = duplicate_nodes.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("customers").alias("group_size")
    )
    members = lookup(
        normalized_customers,
        lookup(duplicate_nodes, groups, "component"),
        _SPELLING_KEY,
    )
    return members.select("customer_id", "group_id", "group_size")


def _build_typo_edges(nodes: DataFrame) -> DataFrame:
    """Build enough edges to connect all names at edit distance 1, without pairwise comparison.

    The blocking keys for a name are the name itself and its single-character deletion variants.
    Names that yield the same variant at the same position differ by a substitution; a variant that
    equals a full name indicates an insertion. In both cases all names in the block are connected,
    so one edge from each to a representative node is enough. The number of names sharing a variant
    is bounded by the alphabet, regardless of the number of customers.
    """
    delete_pos = F.col("gap")
    # Shuffle hashes to keep the one large shuffle narrow, then verify the few matches as strings.
    candidates = (
        nodes.withColumn("gap", F.explode(F.sequence(F.lit(0), F.length("name"))))
        .select(
            "node",
            delete_pos,
            F.xxhash64("state", "city", _without_character(delete_pos)).alias("hash"),
        )
        .withColumn("filed", F.count("*").over(Window.partitionBy("hash")))
        .filter(F.col("filed") > 1)
        .join(nodes, "node")
        .withColumn("remainder", _without_character(delete_pos))
    )
    blocking_key = ("hash", "state", "city", "remainder")
    full_name_node = F.min(F.when(delete_pos == 0, F.col("node"))).over(
        Window.partitionBy(*blocking_key)
    )
    min_node_at_pos = F.min("node").over(Window.partitionBy(*blocking_key, delete_pos))
    return candidates.select(
        F.col("node").alias("a"), F.coalesce(full_name_node, min_node_at_pos).alias("b")
    )


def _without_character(position: Column) -> Column:
    """Remove the character at a 1-based position from ``name``; position 0 leaves it unchanged."""
    return F.concat(F.left("name", position - 1), F.substr("name", position + 1))
