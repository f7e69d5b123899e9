"""Five-stage pipeline that turns a raw corpus into training batches.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
data directory ``sf_dir`` contains ``documents``, the toxicity ``labels`` and the ``benchmark``.
Every stage except the last preserves its input columns, regardless of their names. All stages
accept null text and treat it as empty, and an empty input produces an empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jobs
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.jaccard import near_duplicate_groups
from tillroll.llm.packing import pack_documents
from tillroll.llm.stages import run_in_scratch, run_into_folder
from tillroll.llm.suffix_trees import remove_repeated_passages
from tillroll.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more after deobfuscation.

    The model is trained on the documents in ``sf_dir``, because the labels refer to those texts.
    """
    model = jobs.toxicity_model(spark, sf_dir)
    return _apply_with_isolated_columns(
        docs,
        lambda df: score_toxicity(df, model).filter(F.col("score") < jobs.TOXIC_FROM),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of near duplicates or repeated rows: one with its smallest id.

    Documents are near duplicates from a Jaccard index of 0.8 on their five-word shingles.
    """
    return _apply_with_isolated_columns(
        docs, lambda df: near_duplicate_groups(df).filter("is_first")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller ID.

    Documents that lose all their words are dropped. ``n_chars`` is updated to match the new text.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        is_fully_removed = F.exists(
            "removed_spans", lambda span: span.end - span.start == F.col("n_words")
        )
        return remove_repeated_passages(df, jobs.PASSAGE_WORDS).filter(
            ~is_fully_removed
        )

    deduplicated_df = _apply_with_isolated_columns(docs, deduplicate_passages)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or ten consecutive words from one."""
    benchmark = jobs.read_table(spark, sf_dir, "benchmark")

    def decontaminate(df: DataFrame) -> DataFrame:
        return find_contamination(df, benchmark, jobs.BENCHMARK_WORDS).filter(
            F.col("n_hit") == 0
        )

    return _apply_with_isolated_columns(docs, decontaminate)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its length bucket, batch and slot."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back.

    If ``output_dir`` is set, the results are kept there and an interrupted run can ``resume`` from
    them. The texts referenced by the batches are then in its ``decontamination`` subdirectory.
    """
    if output_dir is None:
        return run_in_scratch(spark, STAGES, sf_dir)
    return run_into_folder(spark, STAGES, sf_dir, output_dir, resume)


def _apply_with_isolated_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform, temporarily renaming pass-through columns so it cannot overwrite them."""
    temp_columns = [
        name if name in ("doc_id", "text") else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_columns)).select(*temp_columns).toDF(*docs.columns)
