"""Market basket analysis: product pairs that customers buy on the same day.

A basket is the set of products one customer id bought on one day. Enumerating the pairs in every
basket would be quadratic for a guest or wholesale account, whose daily basket grows with sales
volume. Customers are therefore processed in two ways, both exact:

* If all of a customer's baskets are small, their pairs are enumerated: a bounded number per item.
* The remaining "bulk" accounts are checked against candidate pairs instead.

Pairs supported only by bulk accounts must become candidates too. Accounts are ranked by their
largest basket. If a pair needs k supporting accounts, the lowest-ranked one is not among the top
k - 1 buyers of either product. Candidate generation can therefore skip each product's top k - 1
buyers, which excludes the largest accounts entirely. The remaining items of a large basket are
paired only within its intersections with baskets of higher-ranked accounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.hashing import short_hash
from tillroll.operators.joins import lookup
from tillroll.operators.selection import top_per_group
from tillroll.session import shuffle_partitions
from tillroll.sources.scratch import materialize

MIN_SUPPORT = 3
MAX_SMALL_BASKET_SIZE = 32

_BASKET_KEYS = ["customer_id", "order_date"]
_PAIR_KEYS = ["product_a", "product_b"]


def find_frequent_pairs(
    sales: DataFrame,
    min_supporters: int = MIN_SUPPORT,
    bulk_threshold: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Find product pairs bought together by at least ``min_supporters`` customer ids, with lift.

    ``bulk_threshold`` is the basket size above which a customer is processed as a bulk account;
    it does not affect the result.
    """
    items = materialize(sales.select(*_BASKET_KEYS, "product_id").distinct(), "zstd")
    accounts = materialize(
        items.groupBy(*_BASKET_KEYS)
        .count()
        .groupBy("customer_id")
        .agg(F.max("count").alias("largest_basket"))
    )
    is_bulk = F.col("largest_basket") > bulk_threshold
    buyer_count, bulk_count = accounts.agg(F.count("*"), F.count_if(is_bulk)).first()
    # Materialize the few bulk accounts so their size is known and the join avoids shuffling items.
    items = lookup(items, materialize(accounts.filter(is_bulk)), "customer_id", "left")
    bulk_items = items.filter(is_bulk)

    pairs = _compute_small_basket_support(items.filter(F.isnull("largest_basket")))
    pairs = pairs.filter(F.col("supporters") + bulk_count >= min_supporters)
    if bulk_count >= min_supporters:
        candidates = generate_bulk_candidates(
            bulk_items, min_supporters, bulk_threshold
        )
        pairs = _sum_support(
            pairs.unionByName(candidates.withColumn("supporters", F.lit(0)))
        )
    pairs = _with_buyer_counts(pairs, items)
    if bulk_count:
        pairs = materialize(pairs)
        pairs = _sum_support(
            pairs.unionByName(_compute_bulk_support(pairs, bulk_items, min_supporters))
        )

    lift_denominator = F.col("customers_a").cast("double") * F.col("customers_b")
    return pairs.filter(F.col("supporters") >= min_supporters).select(
        *_PAIR_KEYS,
        F.col("supporters").alias("pair_customers"),
        "customers_a",
        "customers_b",
        (F.col("supporters") * float(buyer_count) / lift_denominator).alias("lift"),
    )


def _compute_small_basket_support(items: DataFrame) -> DataFrame:
    subsequent_products = F.slice("products", F.col("index") + 2, F.size("products"))
    return (
        items.groupBy(short_hash(*_BASKET_KEYS), *_BASKET_KEYS)
        .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
        .filter(F.size("products") > 1)
        .select(
            "customer_id",
            "products",
            F.posexplode("products").alias("index", "product_a"),
        )
        .select(
            "customer_id",
            "product_a",
            F.explode(subsequent_products).alias("product_b"),
        )
        .groupBy(*_PAIR_KEYS)
        .agg(F.count_distinct("customer_id").alias("supporters"))
    )


def generate_bulk_candidates(
    bulk_items: DataFrame, min_supporters: int, block_size: int
) -> DataFrame:
    """Generate a superset of the pairs that reach minimum support from bulk accounts alone.

    A ``group`` is an intersection of baskets, and ``weight`` is the sort key of their
    highest-ranked account. Each group starts as one basket and is intersected with one
    higher-ranked basket for each additional supporting account.
    """
    basket_id = F.xxhash64(*_BASKET_KEYS).alias("group")
    weight = F.struct("largest_basket", "customer_id").alias("weight")
    basket_items = materialize(bulk_items.select("product_id", basket_id, weight))
    top_buyers = top_per_group(
        basket_items.drop("group").distinct(),
        ["product_id"],
        [F.desc("weight")],
        min_supporters - 1,
    )
    groups = materialize(
        lookup(basket_items, top_buyers, ["product_id", "weight"], "left_anti")
    )
    unsplit_dfs = []
    for _ in range(min_supporters - 1):
        if split_result := _split_groups(groups, basket_items, block_size):
            unsplit_df, groups = split_result
            unsplit_dfs.append(unsplit_df)
        else:
            break
    return _generate_group_pairs(
        reduce(DataFrame.unionByName, unsplit_dfs, groups), block_size
    )


def _split_groups(
    groups: DataFrame, basket_items: DataFrame, split_threshold: int
) -> tuple[DataFrame, DataFrame] | None:
    """Split groups by intersecting them with higher-ranked baskets, where that prunes pairs.

    Returns the unsplit groups and the new subgroups, or ``None`` if no group is worth splitting.
    """
    pair_count = F.count("*") * (F.count("*") - 1)
    basket_counts = basket_items.groupBy("product_id").agg(
        F.count("*").alias("baskets")
    )
    split_candidates = materialize(
        lookup(groups, basket_counts, "product_id")
        .groupBy("group")
        .agg(
            F.count("*").alias("size"),
            pair_count.alias("pairs"),
            F.sum("baskets").alias("effort"),
        )
        .filter((F.col("size") > split_threshold) & (F.col("effort") < F.col("pairs")))
    )
    if split_candidates.isEmpty():
        return None
    other_items = basket_items.toDF("product_id", "other", "heavier")
    intersections = lookup(
        lookup(groups, split_candidates, "group", "left_semi"),
        other_items,
        "product_id",
    )
    intersections = materialize(
        intersections.filter(F.col("heavier") > F.col("weight"))
    )
    remaining_pairs = (
        intersections.groupBy("group", "other")
        .agg(pair_count.alias("left"))
        .groupBy("group")
        .sum("left")
    )
    groups_to_split = lookup(
        split_candidates, remaining_pairs.toDF("group", "left"), "group", "left"
    ).filter(F.coalesce("left", F.lit(0)) <= F.col("pairs"))
    subgroups = lookup(intersections, groups_to_split, "group", "left_semi").select(
        "product_id",
        F.xxhash64("group", "other").alias("group"),
        F.col("heavier").alias("weight"),
    )
    return lookup(groups, groups_to_split, "group", "left_anti"), materialize(subgroups)


def _generate_group_pairs(groups: DataFrame, block_size: int) -> DataFrame:
    """Generate each group's pairs with a salted self-join, spreading large groups across tasks."""
    block_counts = groups.groupBy("group").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    groups = materialize(lookup(groups, block_counts, "group"))
    assigned_block = F.pmod(F.xxhash64("product_id"), F.col("blocks")).alias("block")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    salted_items = groups.select(
        "group", assigned_block, F.col("product_id").alias("product_a")
    )
    replicated_items = groups.select(
        "group", all_blocks, F.col("product_id").alias("product_b")
    )
    return (
        salted_items.repartition(shuffle_partitions(groups), "group", "block")
        .join(replicated_items.hint("merge"), ["group", "block"])
        .filter(F.col("product_a") < F.col("product_b"))
        .select(*_PAIR_KEYS)
    )


def _with_buyer_counts(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add the distinct buyer count and bulk account count for each product in a pair."""
    buyer_counts = (
        items.select("product_id", "customer_id", "largest_basket")
        .distinct()
        .groupBy("product_id")
        .agg(F.count("*"), F.count("largest_basket"))
    )
    for side in "ab":
        side_counts = buyer_counts.toDF(
            f"product_{side}", f"customers_{side}", f"bulk_{side}"
        )
        pairs = lookup(pairs, side_counts, f"product_{side}")
    return pairs


def _compute_bulk_support(
    pairs: DataFrame, bulk_items: DataFrame, min_supporters: int
) -> DataFrame:
    """Return one row per pair and bulk account that bought both products on the same day.

    Only buyers of the rarer product are checked. The date range bounds their order date arrays.
    """
    order_dates = bulk_items.groupBy("customer_id", "product_id").agg(
        F.collect_list("order_date")
    )
    a_is_rarer = F.col("bulk_a") <= F.col("bulk_b")
    a, b = (F.col(name) for name in _PAIR_KEYS)
    candidates = pairs.filter(
        F.col("supporters") + F.least("bulk_a", "bulk_b") >= min_supporters
    ).withColumns(
        {
            "rarer": F.when(a_is_rarer, a).otherwise(b),
            "other": F.when(a_is_rarer, b).otherwise(a),
        }
    )
    candidate_buyers = lookup(
        candidates, order_dates.toDF("customer_id", "rarer", "rarer_days"), "rarer"
    )
    other_order_dates = order_dates.toDF("customer_id", "other", "other_days")
    return (
        lookup(candidate_buyers, other_order_dates, ["customer_id", "other"])
        .filter(F.arrays_overlap("rarer_days", "other_days"))
        .withColumn("supporters", F.lit(1))
        .select(*pairs.columns)
    )


def _sum_support(pairs: DataFrame) -> DataFrame:
    group_keys = [name for name in pairs.columns if name != "supporters"]
    return pairs.groupBy(*group_keys).agg(F.sum("supporters").alias("supporters"))
