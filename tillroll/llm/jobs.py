"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` and, where needed, ``labels``, ``benchmark`` and ``embeddings``.
When an operator returns texts or spans, its job reports their counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_contamination
from tillroll.llm.jaccard import near_duplicate_groups
from tillroll.llm.learning import keep_consistent_labels, held_out, training_labels
from tillroll.llm.license_rules import BASE_RULES
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.neighbours import build_index, search
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import fit_quality, score_quality
from tillroll.llm.suffix_arrays import remove_repeated_bytes
from tillroll.llm.suffix_trees import remove_repeated_passages
from tillroll.llm.tokens import attribute_tokens
from tillroll.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillroll.sources.tables import require_input_path

PASSAGE_WORDS = 13
REPEAT_BYTES = 200
SHINGLE_WORDS, SIMILARITY = 4, 0.85
BENCHMARK_WORDS = 10
GOOD_FROM, TOXIC_FROM = 0.3, 0.5
QUERY_EVERY, NEIGHBOURS = 100, 10


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(require_input_path(spark, data_dir, table_name))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document and summarise the remaining text."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    # Literal replacements are several times faster than a single regex for all whitespace.
    for whitespace_char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    single_spaced = F.when(
        text.contains("  "), F.regexp_replace(text, " +", " ")
    ).otherwise(text)
    return remove_repeated_passages(docs, PASSAGE_WORDS).select(
        "doc_id",
        "n_words",
        _total_span_length("removed_spans").alias("n_removed"),
        F.sha2(F.trim(single_spaced), 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of the three base phrases."""
    base_matches = F.filter("matches", lambda match: match["rule"] < len(BASE_RULES))
    base_labels = F.lit([rule.label for rule in BASE_RULES])
    matched_labels = F.transform(
        "base.rule", lambda rule_index: base_labels[rule_index]
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    scanned = scan_licenses(read_table(spark, data_dir).select("doc_id", "text"))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        format_labels(matched_labels).alias("base_labels"),
        format_labels(F.concat(matched_labels, "licenses")).alias("labels"),
        "score",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and summarise what remains of each document."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return remove_repeated_bytes(docs, REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return search(build_index(vectors), queries, NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model fitted on the positive examples in the training split."""
    docs = read_table(spark, data_dir)
    labels = keep_consistent_labels(
        training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    model = fit_quality(docs, labels.filter(F.col("label") == 1))
    return _select_predictions(score_quality(docs, model), GOOD_FROM)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, at a Jaccard index of 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, SIMILARITY)
    return groups.select("doc_id", "n_shingles", "component_id")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the matching items."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, BENCHMARK_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document, with a breakdown by title and paragraph."""
    counted = attribute_tokens(
        read_table(spark, data_dir), vocabulary_path=vocabulary_path
    )
    return counted.select(
        "doc_id", "n_tokens", F.size("sections").alias("n_sections"), "sections"
    )


def packing(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Assign each document chunk a batch and slot, bucketing by length to minimise padding."""
    return pack_documents(read_table(spark, data_dir), vocabulary_path=vocabulary_path)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the directory's documents, excluding held-out labels."""
    labels = training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return fit_toxicity(read_table(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscating its words."""
    scored = score_toxicity(
        read_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, TOXIC_FROM)


def _total_span_length(spans_col: str) -> Column:
    lengths = F.transform(spans_col, lambda span: span["end"] - span["start"])
    return F.aggregate(
        lengths, F.lit(0).cast("long"), lambda total, length: total + length
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
