"""Test the pipeline end to end, plus column pass-through and empty input for every operator."""

from __future__ import annotations

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_random_text,
    write_tables,
)
from tests.support import create_df, collect_tuples
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.jaccard import near_duplicate_groups
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.quality import fit_quality, score_quality
from tillroll.llm.suffix_arrays import remove_repeated_bytes
from tillroll.llm.suffix_trees import remove_repeated_passages
from tillroll.llm.tokens import attribute_tokens
from tillroll.llm.toxicity import fit_toxicity, score_toxicity
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize

OPERATORS = {
    "passages": remove_repeated_passages,
    "licenses": scan_licenses,
    "bytes": remove_repeated_bytes,
    "quality": lambda docs: score_quality(docs, fit_quality(docs, docs)),
    "near duplicates": near_duplicate_groups,
    "contamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "tokens": attribute_tokens,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs.withColumn("label", F.lit(1)))
    ),
}
EDGE_CASE_TYPE_EXPRS = [
    "timestamp_seconds(1) AS seen",
    "map('a', array(struct(1.5 AS b, X'00' AS c))) AS nested",
    "NULL AS nothing",
]
INTERNAL_COLUMN_NAMES = (
    "block row other c0 digest node features half label _ odd.name".split()
)
RESULT_COLUMN_NAMES = (
    "n_words n_bytes score n_tokens sections is_first n_hit removed_spans".split()
)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_operator_preserves_extra_columns_and_handles_empty_input(spark, operator):
    base_df = documents(spark, [(1, "some words"), (None, None)])
    extra_columns = {
        name: F.lit("theirs") for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
    }
    wide_df = base_df.withColumns(extra_columns).selectExpr("*", *EDGE_CASE_TYPE_EXPRS)

    def run_operator(docs):
        return operator(docs).toArrow().sort_by("doc_id")

    inputs = (base_df, wide_df, base_df.limit(0))
    base_result, wide_result, empty_result = run_concurrently(
        spark, [partial(run_operator, df) for df in inputs]
    )
    assert (
        len(base_result) == 2
        and not len(empty_result)
        and empty_result.column_names == base_result.column_names
    )
    assert collect_tuples(
        wide_result.select(base_result.column_names)
    ) == collect_tuples(base_result)
    passthrough_columns = [
        name for name in wide_df.columns if name not in base_result.column_names
    ]
    assert collect_tuples(
        wide_result.drop_columns(base_result.column_names)
    ) == collect_tuples(wide_df.toArrow().select(passthrough_columns))


def write_corpus_folder(spark, folder, texts, toxic_ids, benchmark_items):
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0, 0.9)
        for doc_id, text in texts
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double"
    labels = [
        (doc_id, int(doc_id in toxic_ids))
        for doc_id, _ in texts
        if (doc_id or 0) >= 100
    ]
    return write_tables(
        folder,
        documents=create_df(spark, schema, rows),
        labels=create_df(spark, "doc_id long, toxic int", labels),
        benchmark=create_df(spark, "item_id long, text string", benchmark_items),
    )


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(13)
    original = generate_random_text(rng, 200)
    passage = generate_random_text(rng, 60)
    question = generate_random_text(rng, 20)
    unique_text = generate_random_text(rng, 80)
    toxic_ids = range(100, 130)
    # The insults are synthetic test data.
    texts = [
        *(
            (doc_id, generate_random_text(rng, 40) + " idiot" * (doc_id in toxic_ids))
            for doc_id in range(100, 220)
        ),
        (1, f"{generate_random_text(rng, 40)} 1d10t"),
        *[(2, original)] * 2,
        (3, apply_random_edits(rng, original, 2)),
        (4, f"{generate_random_text(rng, 80)} {passage}"),
        (5, f"{passage} {unique_text}"),
        (6, passage),
        (7, f"{generate_random_text(rng, 30)} {question}"),
        *((8, None), (9, ""), (None, generate_random_text(rng, 30))),
    ]
    data_dir = write_corpus_folder(spark, tmp_path, texts, toxic_ids, [(1, question)])
    docs = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == source_df.dtypes
        dropped_df = previous_df.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_by_stage[name] = sorted(
            doc_id for (doc_id,) in collect_tuples(dropped_df)
        )
    assert dropped_by_stage == {
        "toxicity": [1, *toxic_ids],
        "jaccard_join": [2, 3],
        "substring_dedup": [6],
        "decontamination": [7],
    }
    assert collect_tuples(docs.exceptAll(source_df)) == [
        (5, unique_text, "en", "web", len(unique_text), 0.9)
    ]
    packed = corpus_pipeline.pack(spark, docs, data_dir)
    assert set(collect_tuples(packed.select("doc_id"))) == set(
        collect_tuples(docs.select("doc_id"))
    )


def test_labels_are_not_applied_to_different_texts_with_same_id(spark, tmp_path):
    rng = random.Random(14)
    toxic_ids = range(100, 130)
    # The insults are synthetic test data.
    texts = [
        (doc_id, generate_random_text(rng, 9) + " idiot" * (doc_id in toxic_ids))
        for doc_id in range(100, 220)
    ]
    data_dir = write_corpus_folder(spark, tmp_path, texts, toxic_ids, [])
    unseen_docs = documents(spark, [(100, "kind words"), (200, "you idiot")])
    assert collect_tuples(corpus_pipeline.drop_toxic(spark, unseen_docs, data_dir)) == [
        (100, "kind words")
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed = corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, [], (), [])
    )
    assert packed.isEmpty() and "batch_id" in packed.columns
