"""Test token attribution against offsets from an independent tokenizer library."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows
from tests.support import create_df, collect_tuples
from tillroll.llm import jobs
from tillroll.llm.tokens import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields,
    token_count,
)


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def brute_force_token_counts(spans, low, high, rule):
    overlap_ratios = [
        max(0, min(end, high) - max(start, low)) / (end - start) for start, end in spans
    ]
    counts = {
        "first": sum(low <= start < high for start, _ in spans),
        "last": sum(low < end <= high for _, end in spans),
        "share": sum(overlap_ratios),
    }
    return pytest.approx(counts[rule]), sum(0 < ratio < 1 for ratio in overlap_ratios)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_brute_force_on_random_sections(spark, offsets, rule):
    rng = random.Random(11)
    texts = [
        "Unbelievable, isn't it?\n\n  Crêpes 🎁 漢字 <|endoftext|> 1234 ",
        "plain text",
        "",
        None,
    ]
    bounds = [None, *range(-2, 62)]
    rows = [
        (text, [("part", *rng.choices(bounds, k=2)) for _ in range(200)])
        for text in texts
    ]
    schema = "text string, parts array<struct<name: string, start: int, end: int>>"
    docs = create_df(spark, schema, [*rows, ("no sections", None)]).coalesce(1)
    for row in attribute_tokens(docs, F.col("parts"), rule).collect():
        spans = offsets(row.text)
        assert row.n_tokens == len(spans) and len(row.sections) == len(row.parts or [])
        for section in row.sections:
            assert 0 <= section.start <= section.end <= len(row.text or "")
            assert section[3:] == brute_force_token_counts(
                spans, section.start, section.end, rule
            )


def test_line_sections_cover_text_and_sum_to_total_tokens(spark, offsets):
    rows = [*make_edge_case_rows(), (1, "\n\nafter blank lines\nend")]
    result = attribute_tokens(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        assert "".join(
            row.text[section.start : section.end] for section in row.sections
        ) == (row.text or "")
        assert (
            sum(section.n_tokens for section in row.sections)
            == row.n_tokens
            == len(offsets(row.text))
        )


def test_concatenated_fields_attribute_words_to_their_source_field(spark):
    schema = "prompt string, hint string, answer string"
    pairs = create_df(spark, schema, [("Say hello", None, "hello")])
    result = attribute_tokens(
        concat_fields(pairs, ["prompt", "answer"], " "), F.col("sections")
    )
    assert [tuple(section) for section in result.first().sections] == [
        ("prompt", 0, 10, 2.0, 1),
        ("answer", 10, 15, 1.0, 1),
    ]
    assert concat_fields(pairs, pairs.columns).first().text == "Say hello\n\nhello"


def test_token_count_handles_long_runs_of_one_character(spark):
    docs = documents(spark, [(1, " " * 1_500_000 + "x"), (2, "a" * 1_000_000)])
    assert collect_tuples(docs.select(token_count(spark))) == [(1_500_000,), (250_000,)]


def test_token_counts_job_matches_reference_tokenizer(spark, small_dir, offsets):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    result = jobs.token_counts(spark, small_dir).select("doc_id", "n_tokens")
    assert dict(collect_tuples(result)) == {
        doc_id: len(offsets(text)) for doc_id, text in rows
    }
