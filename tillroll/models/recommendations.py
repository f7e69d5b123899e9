"""Product recommendations based on co-purchases.

The model is a set of association rules: "of the customers who bought A, this fraction bought B on
the same day". Counts are exact for baskets and purchase histories of any size. Each of a customer's
orders votes for the consequents of its matching rules. A product's score is the sum of those votes
or its overall popularity, whichever is higher.

Finding the top ten does not require scoring the whole catalogue. For a customer who has bought m
products, the only candidates are the products with a vote and the m + 10 most popular ones. The
result is therefore the model's exact top N, at a cost linear in the size of the purchase history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.insights.baskets import find_frequent_pairs
from tillroll.kpis.reports import TOP_N
from tillroll.models.retention import CUTOFF
from tillroll.operators.hashing import short_hash
from tillroll.operators.joins import lookup
from tillroll.operators.repeat import repeat_rows
from tillroll.operators.selection import top_per_group
from tillroll.operators.sliced_window import SlicedWindow, running_total
from tillroll.shop import Shop
from tillroll.sources.scratch import materialize

MIN_CONFIDENCE = 0.05

# Smoothing pseudo-count that lowers rule confidence for products with few buyers.
_PRIOR_BUYERS = 10
# Scale votes to integers so that sums do not depend on aggregation order.
_VOTE_SCALE = 1_000_000
# Skew threshold: typical customers buy fewer distinct products. Does not affect the results.
_ORDINARY_PRODUCTS = 2_000


def build_recommendations(
    shop: Shop, cutoff: date = CUTOFF, limit: int = TOP_N
) -> DataFrame:
    """Return the top ``limit`` unpurchased products for each known buyer before the cutoff."""
    past_sales = shop.sales.filter(F.col("order_date") < cutoff)
    past_sales = past_sales.select("customer_id", "product_id", "order_date")
    sales = materialize(
        lookup(past_sales, shop.customers, "customer_id", "left_semi"), "zstd"
    )
    history = materialize(
        sales.groupBy("customer_id", "product_id").agg(F.count("*").alias("orders")),
        "zstd",
    )
    customer_stats = materialize(
        history.groupBy("customer_id").agg(F.count("*").alias("owned"))
    )
    products = materialize(
        history.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )

    rule_votes = lookup(history, _mine_association_rules(sales), "product_id").select(
        "customer_id",
        F.col("leads_to").alias("product_id"),
        (F.col("orders") * F.col("vote")).alias("votes"),
    )
    popularity = F.try_divide(F.max("buyers"), F.lit(history.count()))
    score = F.greatest(F.sum("votes") / _VOTE_SCALE, popularity)
    # Union in the history so one aggregation both merges candidates and flags purchases to exclude.
    candidates = rule_votes.unionByName(
        _most_popular(products, customer_stats, limit), allowMissingColumns=True
    )
    unpurchased = (
        _repartition_with_salt(
            candidates.unionByName(history, allowMissingColumns=True), customer_stats
        )
        .groupBy("customer_id", "lane", "product_id")
        .agg(score.alias("score"), F.max("orders").alias("orders"))
        .filter(F.isnull("orders"))
    )
    group_keys = [short_hash("customer_id"), "customer_id"]
    top_products = top_per_group(
        unpurchased, group_keys, [F.desc("score"), "product_id"], limit
    )
    return top_products.select("customer_id", "position", "product_id", "score")


def _repartition_with_salt(
    candidates: DataFrame, customer_stats: DataFrame
) -> DataFrame:
    """Repartition candidates by customer, salting large accounts by product to reduce skew.

    A task that holds all of a customer's candidates only needs to emit the top ones.
    """
    large_accounts = materialize(
        customer_stats.filter(F.col("owned") > _ORDINARY_PRODUCTS)
    )
    salt = F.pmod(F.xxhash64("product_id"), F.ceil(F.col("owned") / _ORDINARY_PRODUCTS))
    salted = lookup(candidates, large_accounts, "customer_id", "left").withColumn(
        "lane", salt
    )
    return salted.drop("owned").repartition("customer_id", "lane")


def _mine_association_rules(sales: DataFrame) -> DataFrame:
    """Return ``(product_id, leads_to, vote)`` for every rule that meets ``MIN_CONFIDENCE``."""
    directed_rules = (
        F.struct(
            F.col(f"product_{antecedent}").alias("product_id"),
            F.col(f"product_{consequent}").alias("leads_to"),
            F.col(f"customers_{antecedent}").alias("buyers"),
        )
        for antecedent, consequent in ("ab", "ba")
    )
    # Subtract one customer to discount chance co-occurrence.
    confidence = (F.col("pair_customers") - 1) / (F.col("buyers") + _PRIOR_BUYERS)
    return (
        find_frequent_pairs(sales, min_supporters=2)
        .select("pair_customers", F.inline(F.array(*directed_rules)))
        .filter(confidence >= MIN_CONFIDENCE)
        .select(
            "product_id", "leads_to", F.floor(confidence * _VOTE_SCALE).alias("vote")
        )
    )


def _most_popular(
    products: DataFrame, customer_stats: DataFrame, limit: int
) -> DataFrame:
    """Return enough of the most popular products per customer to include ``limit`` unpurchased.

    Every customer needs the top ranks, so those are broadcast. Only large accounts need the tail.
    """
    rank_window = SlicedWindow.over(products, [], [-F.col("buyers"), "product_id"])
    ranked = materialize(
        rank_window.with_columns(products, rank=running_total(F.lit(1)))
    )
    rank_limits = customer_stats.select(
        "customer_id", (F.col("owned") + limit).alias("depth")
    )
    is_top_rank = F.col("rank") <= _ORDINARY_PRODUCTS
    rank_sequence = F.sequence(F.lit(1), F.least("depth", F.lit(_ORDINARY_PRODUCTS)))
    top_ranks = rank_limits.select(
        "customer_id", F.explode(rank_sequence).alias("rank")
    )
    large_account_ranks = repeat_rows(
        rank_limits.filter(F.col("depth") > _ORDINARY_PRODUCTS), "depth", "rank"
    )
    return (
        top_ranks.join(F.broadcast(ranked.filter(is_top_rank)), "rank")
        .unionByName(lookup(large_account_ranks.filter(~is_top_rank), ranked, "rank"))
        .drop("rank")
    )
