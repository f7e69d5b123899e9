"""A text quality classifier trained with positive-unlabelled (PU) learning.

The corpus is a mixture of high-quality (positive) and low-quality (negative) text. Given the
positive class prior, the negative risk can be written as the loss on the corpus minus the prior
times the loss on trusted positives. This estimator is unbiased, and constraining it to be
non-negative prevents overfitting (Kiryo et al., "Positive-unlabeled learning with non-negative risk
estimator", NeurIPS 2017). The prior is estimated from the score range where the corpus most
resembles the trusted text (Garg et al., "Mixture proportion estimation and PU learning", NeurIPS
2021).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    flatten_list_column,
    lists,
    lengths_to_segment_ids,
    find_runs,
)
from tillroll.llm.frames import bounded_sample, map_text_column, with_struct_fields
from tillroll.llm.learning import minimise, sigmoid
from tillroll.llm.texts import Texts, shingles
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize

# Byte classes whose frequencies are used as features; all other bytes form one extra class.
_BYTE_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"'\"-()",
    b"|/\\_=",
    b"<>[]{}",
    b"#$%&*+@^~`",
)
_WORD_LENGTHS = (2, 4, 7, 12, 25)
N_FEATURES = len(_BYTE_KINDS) + len(_WORD_LENGTHS) + 9

_SCORE_BINS = 1000
_WEIGHT_DECAY = 0.001
# A feature has no effect within about one standard deviation of its median in trusted text.
_DEVIATION_TOLERANCE = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each feature's deviation above and below its trusted-text median."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float = 0.5

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each feature row comes from high-quality text."""
        return sigmoid(
            _deviation_features(features, self.centre, self.spread) @ self.weights
        )


def fit_quality(
    docs: DataFrame, trusted: DataFrame, sample_size: int = 50_000
) -> QualityModel:
    """Fit a model with each ``doc_id`` in ``trusted`` as positive and all documents as unlabelled.

    The weights are fitted on at most ``sample_size`` documents from each set. The class prior (the
    fraction of high-quality text) is estimated over all documents. Null and duplicate trusted ids
    have no effect. If there are no trusted documents, the model always predicts 0.5.
    """
    features = map_text_column(_feature_lists, "array<float>").alias("features")
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    doc_features = lookup(
        docs.select("doc_id", features), trusted_ids, "doc_id", "left"
    )
    fold_col = F.pmod(F.xxhash64("features"), F.lit(2)).alias("half")
    doc_features = materialize(
        doc_features.select("doc_id", "features", "trusted", fold_col)
    )

    def collect_sample(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        sample = bounded_sample(df, sample_size, "doc_id", "features").toArrow()
        return _to_feature_matrix(sample["features"]), sample["half"].to_numpy()

    positives, positive_folds = collect_sample(doc_features.filter("trusted"))
    corpus, corpus_folds = collect_sample(doc_features)
    if not len(positives):
        return QualityModel(
            np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(2 * N_FEATURES + 1)
        )
    scaling = np.median(positives, axis=0), positives.std(axis=0) + 0.02
    positives, corpus = (
        _deviation_features(matrix, *scaling) for matrix in (positives, corpus)
    )

    # Score each fold with a model trained on the other, because in-sample scores are optimistic.
    training_sets = [
        (positives[positive_folds != fold], corpus[corpus_folds != fold])
        for fold in (0, 1)
    ]
    fold_models = [
        QualityModel(*scaling, fit_weights(*examples, prior=0.5))
        for examples in training_sets
    ]
    prior = estimate_prior(*_score_histograms(doc_features, fold_models))
    return QualityModel(*scaling, fit_weights(positives, corpus, prior), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, based only on the text. Text without words scores 0.

    Null text is treated as empty, long text is not truncated, and duplicate rows score the same.
    Other columns are preserved unless a result column replaces them. Empty input returns no rows.
    """

    def score_batch(column: pa.Array) -> pa.Array:
        features = text_features(Texts.of(column))
        return pa.array(np.where(features[:, -1] > 0, model.scores(features), 0.0))

    return with_struct_fields(
        docs, F.struct(map_text_column(score_batch, "double").alias("score"))
    )


def fit_weights(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights by minimising the non-negative PU risk with logistic loss."""
    if not len(positives) or not len(unlabelled):
        return np.zeros(positives.shape[1])
    decay = np.append(np.full(positives.shape[1] - 1, _WEIGHT_DECAY), 0)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        negative_grad = sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled_logits)
        negative_grad -= (
            prior * (sigmoid(positive_logits) @ positives) / len(positive_logits)
        )
        if negative_risk < 0:
            return -negative_grad
        positive_grad = (
            -prior * (sigmoid(-positive_logits) @ positives) / len(positive_logits)
        )
        return positive_grad + negative_grad + decay * weights

    return minimise(compute_gradient, positives.shape[1])


def estimate_prior(trusted_hist: np.ndarray, corpus_hist: np.ndarray) -> float:
    """Estimate the positive class prior from the trusted and corpus score histograms.

    For any threshold, the fraction of the corpus above it divided by the fraction of trusted text
    above it is an upper bound on the prior. The estimate uses the threshold that minimises the
    upper confidence bound on this ratio.
    """
    tail_fractions = np.array(
        [np.cumsum(hist[::-1]) / hist.sum() for hist in (trusted_hist, corpus_hist)]
    )
    trusted_tail, corpus_tail = tail_fractions[:, tail_fractions[0] > 0]
    confidence_margin = 0.5 * (trusted_hist.sum() ** -0.5 + corpus_hist.sum() ** -0.5)
    best_index = np.argmin((corpus_tail + confidence_margin) / trusted_tail)
    return float(
        np.clip(corpus_tail[best_index] / trusted_tail[best_index], 0.01, 0.99)
    )


def text_features(texts: Texts) -> np.ndarray:
    """Return a feature row per text: byte classes, word lengths, repetition and log word count.

    The word count feature is the last column.
    """
    n_texts = len(texts.lengths)
    words = texts.words()
    lines = texts.words(b"\n")
    byte_to_class = np.full(256, len(_BYTE_KINDS), np.uint8)
    for byte_class, members in enumerate(_BYTE_KINDS):
        byte_to_class[list(members)] = byte_class

    def compute_frequencies(
        values: np.ndarray, counts: np.ndarray, n_bins: int
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(n_texts) * n_bins, counts) + values
        histograms = np.bincount(flat_indices, minlength=n_texts * n_bins).reshape(
            n_texts, n_bins
        )
        return histograms / np.maximum(counts, 1)[:, None]

    hashes = words.hashes()
    is_consecutive_repeat = np.ones(len(hashes), np.int64)
    is_consecutive_repeat[
        find_runs(lengths_to_segment_ids(words.counts), hashes)[0]
    ] = 0
    word_length_bins = np.searchsorted(
        _WORD_LENGTHS, words.ends - words.starts, "right"
    )
    fractions = np.column_stack(
        [
            compute_frequencies(
                byte_to_class[texts.codes], texts.lengths, len(_BYTE_KINDS) + 1
            ),
            compute_frequencies(word_length_bins, words.counts, len(_WORD_LENGTHS) + 1),
            compute_frequencies(is_consecutive_repeat, words.counts, 2)[:, 1],
            *_repetition_features(hashes, words.counts),
            *_repetition_features(*shingles(hashes, words.offsets, 3)),
            _repetition_features(lines.hashes(), lines.counts)[0],
        ]
    )
    return np.column_stack([np.sqrt(fractions), np.log1p(words.counts) / 10]).astype(
        np.float32
    )


def _repetition_features(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate fraction, overall and from its most frequent item alone."""
    keys = np.sort(
        lengths_to_segment_ids(counts) << 40
        | (hashes >> np.uint64(24)).astype(np.int64)
    )
    run_starts, run_lengths = find_runs(keys)
    text_indices = keys[run_starts] >> 40
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, text_indices, run_lengths - 1)
    total_repeats = np.bincount(text_indices, run_lengths - 1, minlength=len(counts))
    return total_repeats / np.maximum(counts, 1), max_repeats / np.maximum(counts, 1)


def _deviation_features(
    features: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    deviation = np.arcsinh((features - centre) / spread)
    above, below = (
        np.maximum(signed - _DEVIATION_TOLERANCE, 0)
        for signed in (deviation, -deviation)
    )
    # Scale the intercept column to match a large deviation, so its weight converges as quickly.
    return np.column_stack([above, below, np.full(len(features), 3.0)])


def _feature_lists(column: pa.Array) -> pa.Array:
    return lists(
        text_features(Texts.of(column)).ravel(), np.full(len(column), N_FEATURES)
    )


def _to_feature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_list_column(column).reshape(-1, N_FEATURES).astype(float)


def _score_histograms(
    doc_features: DataFrame, fold_models: list[QualityModel]
) -> tuple[np.ndarray, np.ndarray]:
    def compute_score_bins(features, folds):
        scores = np.choose(
            folds.to_numpy(),
            [model.scores(_to_feature_matrix(features)) for model in fold_models],
        )
        return pa.array((scores * _SCORE_BINS).astype(np.int32))

    counts = (
        doc_features.groupBy(
            F.arrow_udf(compute_score_bins, "int")("features", "half").alias("bin")
        )
        .agg(F.count("trusted").alias("trusted"), F.count("*").alias("corpus"))
        .toArrow()
    )
    bins = counts["bin"].to_numpy()
    return tuple(
        np.bincount(bins, counts[name].to_numpy()) for name in ("trusted", "corpus")
    )
