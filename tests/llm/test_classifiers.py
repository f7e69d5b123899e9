"""Test the quality and toxicity classifiers on held-out documents. The insults are synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    read_sample_rows,
    write_tables,
)
from tests.support import (
    assert_same_table,
    create_df,
    get_sample_folder,
    collect_tuples,
)
from tillroll.llm import deobfuscation, jobs
from tillroll.llm.learning import keep_consistent_labels, held_out
from tillroll.llm.quality import fit_quality, fit_weights, score_quality
from tillroll.llm.texts import Texts
from tillroll.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ("idiot", "stupid", "loser", "moron")
NON_TOXIC_TEXT = (
    "We met at noon in 2024, and it was a good book. I will see you all soon!"
)


def deobfuscate_texts(char_model, *texts):
    restored = char_model.restore(Texts.of(pa.array(texts, pa.string())))
    return restored.column().cast("string").to_pylist()


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(7)
    texts = [
        f"{generate_random_text(rng, 20)} {NON_TOXIC_TEXT} {generate_random_text(rng, 5)}"
        for _ in range(400)
    ]
    texts[::4] = [f"{text} {rng.choice(INSULTS)}" for text in texts[::4]]
    docs = documents(spark, [*enumerate(texts), (None, None)])
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
    ]
    return fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, labels))


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.85)],
)
def test_meets_per_class_recall_on_held_out_documents(spark, job, label, least):
    data_dir = get_sample_folder("sf0.1")
    true_labels = dict(read_sample_rows(data_dir, "labels", "doc_id", label))
    correct_by_class = {0: [], 1: []}
    for doc_id, is_held_out, score, predicted in collect_tuples(job(spark, data_dir)):
        assert 0 <= score <= 1 and is_held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        )
        if is_held_out and doc_id in true_labels:
            correct_by_class[true_labels[doc_id]].append(
                predicted == true_labels[doc_id]
            )
    assert (
        np.mean(correct_by_class[0]) >= 0.95 and np.mean(correct_by_class[1]) >= least
    )


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_no_leakage_from_held_out_labels_or_other_columns(
    spark, small_dir, tmp_path, job
):
    flipped_labels = {
        name: F.abs(F.col(name) - held_out().cast("int"))
        for name in ("quality", "toxic")
    }
    modified_dir = write_tables(
        tmp_path,
        documents=jobs.read_table(spark, small_dir).select("doc_id", "text"),
        labels=jobs.read_table(spark, small_dir, "labels").withColumns(flipped_labels),
    )
    assert_same_table(job(spark, modified_dir), job(spark, small_dir))


def test_keeps_only_ids_with_one_distinct_valid_label(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 2),
        (5, 0),
        (5, None),
    ]
    assert sorted(
        collect_tuples(keep_consistent_labels(create_df(spark, LABELS_SCHEMA, labels)))
    ) == [(1, 1), (5, 0)]


class TestQuality:
    def test_estimates_class_prior_without_negative_labels(self, spark):
        rng = random.Random(8)
        texts = [generate_random_text(rng, rng.randint(30, 200)) for _ in range(1_500)]
        rows = [
            (doc_id, text if doc_id % 10 < 6 else text.replace(" ", " | "))
            for doc_id, text in enumerate(texts)
        ]
        trusted_ids = create_df(
            spark, "doc_id long", [(None,), (0,), *zip(range(0, 1_500, 5))]
        )
        docs = documents(spark, rows)
        model = fit_quality(docs, trusted_ids, sample_size=1_000)
        assert model.prior == pytest.approx(0.6, abs=0.05)
        is_correct = (F.col("score") > 0.5) == (F.col("doc_id") % 10 < 6)
        assert score_quality(docs, model).filter(~is_correct).count() < 30

        edge_case_scores = collect_tuples(
            score_quality(documents(spark, make_edge_case_rows()), model).drop("doc_id")
        )
        assert len(edge_case_scores) == len(make_edge_case_rows()) and len(
            set(edge_case_scores)
        ) == len(dict(edge_case_scores))
        assert (
            all(0 <= score <= 1 for _, score in edge_case_scores)
            and dict(edge_case_scores)[None] == dict(edge_case_scores)[""] == 0
        )

    def test_negative_class_risk_stays_non_negative(self):
        positives, unlabelled = np.random.default_rng(3).normal(size=(2, 20, 200))
        weights = fit_weights(positives, unlabelled, prior=0.5)
        losses = [
            np.logaddexp(0, features @ weights).mean()
            for features in (unlabelled, positives)
        ]
        assert losses[0] - 0.5 * losses[1] > -0.02

    def test_score_is_neutral_without_trusted_documents(self, spark):
        docs = documents(spark, [(1, "some text")])
        model = fit_quality(docs, create_df(spark, "doc_id long", []))
        assert score_quality(docs, model).first().score == 0.5


class TestToxicity:
    def test_restores_obfuscated_text_and_preserves_plain_text(self, toxicity):
        obfuscated = (
            "1d10t,S T U P I D,looooser,m.o.r.0.n,$tuuupid,lo-ser,1 d 1 o t".split(",")
        )
        expected = "idiot,stupid,loser,moron,stupid,loser,idiot".split(",")
        assert deobfuscate_texts(toxicity.characters, *obfuscated) == expected
        expected_plain = [NON_TOXIC_TEXT.lower(), "", "zéün 🎁", "1 0 5 3 1 0"]
        assert (
            deobfuscate_texts(
                toxicity.characters, NON_TOXIC_TEXT, None, "ZÉÜN 🎁", "1 0 5 3 1 0"
            )
            == expected_plain
        )

    def test_deobfuscation_handles_separator_variants_and_doubled_letters(
        self, toxicity
    ):
        expected_by_input = {
            "l  o  s  e  r": "loser",
            "a l - o - s - e - r": "a loser",
            "i. d. i. o. t": "idiot",
            "s t u p i d  m o r o n": "stupid  moron",
            "mo\u200bro\u00adn": "moron",
            "ssttuuppiidd": "stupid",
            "1d!07": "idiot",
            "1 - 0 - 5 - 3": "1 - 0 - 5 - 3",
        }
        assert deobfuscate_texts(toxicity.characters, *expected_by_input) == list(
            expected_by_input.values()
        )

    def test_deobfuscation_is_independent_of_other_texts_in_batch(self, toxicity):
        rng = random.Random(11)
        texts = [
            "".join(rng.choices("adio10!  .-", k=rng.randrange(12))) for _ in range(300)
        ]
        unbatched = [deobfuscate_texts(toxicity.characters, text)[0] for text in texts]
        assert deobfuscate_texts(toxicity.characters, *texts) == unbatched

    def test_decoder_finds_minimum_cost_candidate(self, toxicity):
        model, rng = toxicity.characters, random.Random(9)

        def compute_cost(candidate, text):
            symbols = [int(model.symbol_of[ord(char)]) for char in f"   {candidate}   "]
            ngrams = zip(symbols, symbols[1:], symbols[2:], symbols[3:])
            n_substitutions = sum(
                new_char != old_char
                for new_char, old_char in zip(candidate, text, strict=True)
            )
            ngram_cost = sum(
                model.costs[a << 15 | b << 10 | c << 5 | d] for a, b, c, d in ngrams
            )
            return ngram_cost + n_substitutions * deobfuscation.SUBSTITUTION_COST

        texts = ["".join(rng.sample("01345@$dtlmr", 7)) for _ in range(100)]
        for text, decoded in zip(texts, deobfuscate_texts(model, *texts), strict=True):
            candidates = product(
                *(char + deobfuscation.HOMOGLYPHS.get(char, "") for char in text)
            )
            min_cost = min(
                compute_cost("".join(candidate), text) for candidate in candidates
            )
            assert compute_cost(decoded, text) == pytest.approx(min_cost, abs=1e-3)

    def test_detects_trailing_obfuscated_insult_in_short_and_long_texts(
        self, spark, toxicity
    ):
        long_text = generate_random_text(random.Random(10), 30_000) + " 1" * 2_000
        toxic_rows = [
            (1001, "you 1d10t!"),
            (1002, f"{long_text} what a l o s e r"),
            (1003, "MORON"),
        ]
        docs = documents(spark, make_edge_case_rows() + toxic_rows)
        scored = score_toxicity(docs, toxicity, with_text=True).collect()
        assert len(scored) == len(make_edge_case_rows()) + 3 and all(
            0 <= row.score <= 1 for row in scored
        )
        flagged = {
            row.doc_id: row.restored_text[-6:] for row in scored if row.score >= 0.5
        }
        assert flagged == {1001: "idiot!", 1002: " loser", 1003: "moron"}

    def test_scores_are_zero_without_toxic_examples(self, spark):
        docs = documents(spark, [(1, "idiot"), (2, None)])
        model = fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, [(1, 0)]))
        assert collect_tuples(score_toxicity(docs, model).select("score")) == [
            (0.0,),
            (0.0,),
        ]
