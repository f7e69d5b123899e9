"""Predict a product's category from the words in its name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup
from tillroll.operators.selection import first_per_key
from tillroll.sources.scratch import materialize

HOLD_OUT_ONE_IN = 5

# Smoothing pseudo-count that down-weights words seen only once or twice.
_PRIOR_NAMES = 2
# Scale votes to integers so that sums are exact and identical names get the same prediction.
_VOTE_SCALE = 1_000_000


def predict_categories(
    products: DataFrame, hold_out_one_in: int = HOLD_OUT_ONE_IN
) -> DataFrame:
    """Return a predicted category for every cleaned product, alongside any existing category.

    Each word votes for its most frequent category, weighted by the square of that category's share
    of its occurrences, so a discriminative noun outweighs adjectives common to all categories.
    Names with no known words fall back to the largest category. A fraction of the labelled
    products, selected by id hash, is held out of training so the output can be used to measure
    accuracy.
    """
    is_labelled = F.coalesce(F.col("category") != "", F.lit(False))
    in_holdout_bucket = F.pmod(F.xxhash64("product_id"), hold_out_one_in) == 0
    products = materialize(
        products.withColumns(
            {"is_labelled": is_labelled, "is_held_out": is_labelled & in_holdout_bucket}
        )
    )
    is_training = F.col("is_labelled") & ~F.col("is_held_out")
    name_words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    words = products.withColumn("word", F.explode(F.array_distinct(name_words)))

    vote_totals = (
        lookup(
            words.select("product_id", "word"),
            _compute_word_votes(words.filter(is_training)),
            "word",
        )
        .groupBy("product_id", "voted")
        .agg(F.sum("vote").alias("votes"))
    )
    predictions = first_per_key(vote_totals, ["product_id"], [F.desc("votes"), "voted"])
    category_counts = products.filter(is_training).groupBy("category").count()
    fallback_category = (
        category_counts.orderBy(F.desc("count"), "category")
        .limit(1)
        .select("category")
        .scalar()
    )
    return products.join(predictions, "product_id", "left").select(
        "product_id",
        "category",
        "is_labelled",
        "is_held_out",
        F.coalesce("voted", fallback_category).alias("predicted_category"),
    )


def _compute_word_votes(training_words: DataFrame) -> DataFrame:
    """Return each word's most frequent category and its vote weight."""
    smoothed_share = F.max("count") / (F.sum("count") + _PRIOR_NAMES)
    return (
        training_words.groupBy("word", "category")
        .count()
        .groupBy("word")
        .agg(
            F.min(F.struct(-F.col("count"), "category"))["category"].alias("voted"),
            F.ceil(smoothed_share * smoothed_share * _VOTE_SCALE).alias("vote"),
        )
    )
