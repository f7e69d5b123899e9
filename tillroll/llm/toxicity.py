"""Toxicity scoring on deobfuscated text.

Toxic content makes a text toxic regardless of what else it contains. The model is therefore a
noisy-OR: each cue (a word or word prefix) independently makes a text toxic with some probability,
and surrounding non-toxic text never lowers that probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    flatten_list_column,
    lookup_indices,
    list_lengths,
    lists,
    mix64,
    lengths_to_segment_ids,
    find_runs,
    to_struct_array,
)
from tillroll.llm.deobfuscation import CharacterModel, fit_character_model
from tillroll.llm.frames import (
    Columns,
    bounded_sample,
    map_texts,
    map_text_column,
    share,
    with_struct_fields,
)
from tillroll.llm.learning import keep_consistent_labels
from tillroll.llm.texts import NOT_ALPHANUMERIC, Texts
from tillroll.sources.scratch import materialize

_STEM_BYTES = (6, 8)
_CUE_BITS = 44
# Pseudo-count of non-toxic texts added to every cue, to avoid overfitting to a single example.
_WEIGHT_PENALTY = 1.0
# Minimum G statistic for a candidate cue, corresponding to a significance level of 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8
_EM_PASSES = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model where ``P(non-toxic) = exp(-background - sum of cue weights)``."""

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    background: float

    def scores(self, deobfuscated: Texts) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        text_idx, cues = _extract_cues(deobfuscated, self.cues)
        weight_sums = np.bincount(
            text_idx,
            self.weights[lookup_indices(self.cues, cues)],
            len(deobfuscated.lengths),
        )
        return -np.expm1(-self.background - weight_sums)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 30_000, max_cues: int = 5_000
) -> ToxicityModel:
    """Fit the character model on all documents and the cue weights on labelled ones.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; other rows and ids with conflicting labels
    are ignored. Training uses at most ``sample_size`` labelled ids, and duplicate texts count once.
    The ``max_cues`` most significant cues get a weight. Without toxic examples, every score is 0.
    """
    character_model = fit_character_model(docs)
    matched_labels = keep_consistent_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        materialize(bounded_sample(materialize(matched_labels), sample_size, "doc_id"))
    )
    extract_features = partial(
        _build_examples, share(docs.sparkSession, character_model)
    )
    labelled = docs.select("doc_id", F.col("text").cast("string")).join(
        sampled_labels, "doc_id"
    )
    examples = materialize(
        map_texts(
            labelled.drop("doc_id").distinct(),
            extract_features,
            "label int, cues array<long>",
        )
    )

    cues = _select_significant_cues(examples, max_cues)

    def index_significant_cues(column):
        cue_idx = lookup_indices(cues, flatten_list_column(column))
        counts = np.bincount(
            lengths_to_segment_ids(list_lengths(column))[cue_idx >= 0],
            minlength=len(column),
        )
        return lists(cue_idx[cue_idx >= 0].astype(np.int32), counts)

    cue_indices = F.arrow_udf(index_significant_cues, "array<int>")("cues").alias(
        "places"
    )
    indexed_examples = examples.select(
        F.xxhash64("cues").alias("ticket"), "label", cue_indices
    )
    sample = indexed_examples.orderBy("ticket", "label").limit(sample_size)
    return ToxicityModel(
        character_model, cues, *fit_noisy_or(sample.toArrow(), len(cues))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, with_text: bool = False
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1.

    If ``with_text`` is set, also add ``restored_text``, the lowercased, deobfuscated model input.
    The score depends only on the text. Null or empty text gets the model's minimum score.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batch(column: pa.Array) -> pa.Array:
        deobfuscated = broadcast_model.value.characters.restore(Texts.of(column))
        extra_fields = (
            {"restored_text": deobfuscated.column().view(pa.string())}
            if with_text
            else {}
        )
        return to_struct_array(
            score=broadcast_model.value.scores(deobfuscated), **extra_fields
        )

    return_type = "score double, restored_text string" if with_text else "score double"
    return with_struct_fields(docs, map_text_column(score_batch, return_type))


def fit_noisy_or(examples: pa.Table, n_cues: int) -> tuple[np.ndarray, float]:
    """Fit the cue weights and the background weight by expectation maximisation.

    Responsibility for each toxic example is split among its cues according to their weights, so a
    cue that only co-occurs with a stronger one is explained away.
    """
    is_toxic = examples["label"].to_numpy() == 1
    example_idx = lengths_to_segment_ids(list_lengths(examples["places"]))
    cue_idx = flatten_list_column(examples["places"])
    cue_counts = np.bincount(cue_idx, minlength=n_cues)
    example_idx, cue_idx = (
        example_idx[is_toxic[example_idx]],
        cue_idx[is_toxic[example_idx]],
    )
    cue_probs = (
        np.bincount(cue_idx, minlength=n_cues) / (cue_counts + _WEIGHT_PENALTY) / 2
    )
    background_prob = 0.01
    for _ in range(_EM_PASSES):
        log_prob_nontoxic = np.bincount(
            example_idx, np.log1p(-cue_probs)[cue_idx], len(examples)
        )
        log_prob_nontoxic = log_prob_nontoxic + np.log1p(-background_prob)
        posterior_scale = is_toxic / np.maximum(-np.expm1(log_prob_nontoxic), 1e-12)
        cue_probs = (
            cue_probs
            * np.bincount(cue_idx, posterior_scale[example_idx], n_cues)
            / (cue_counts + _WEIGHT_PENALTY)
        )
        background_prob *= posterior_scale.sum() / (
            len(examples) + 2 * is_toxic.sum() + _WEIGHT_PENALTY
        )
    return -np.log1p(-cue_probs), float(-np.log1p(-background_prob))


def _select_significant_cues(examples: DataFrame, max_cues: int) -> np.ndarray:
    """Select the cues most significantly overrepresented in toxic examples, using a G-test."""
    base_rate = examples.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)
    n_toxic, n_total = F.col("toxic"), F.col("seen")
    g_statistic = sum(
        F.when(
            observed > 0, 2 * observed * F.log(observed / (n_total * expected_rate))
        ).otherwise(0)
        for observed, expected_rate in (
            (n_toxic, base_rate),
            (n_total - n_toxic, 1 - base_rate),
        )
    )
    ranked = (
        examples.select("label", F.explode("cues").alias("cue"))
        .groupBy("cue")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("seen"))
        .filter(
            (n_toxic > n_total * base_rate) & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
        )
        .orderBy(g_statistic.desc(), "cue")
    )
    return ranked.select("cue").limit(max_cues).toArrow()["cue"].to_numpy()


def _extract_cues(
    deobfuscated: Texts, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, cue) pairs, optionally limited to cues in ``vocabulary``."""
    words = deobfuscated.words(NOT_ALPHANUMERIC)
    text_idx = lengths_to_segment_ids(words.counts)
    lengths = words.ends - words.starts
    text_idx_parts = [text_idx, *(text_idx[lengths >= size] for size in _STEM_BYTES)]
    hashes = [
        words.hashes(),
        *(mix64(words.heads(size)[lengths >= size]) for size in _STEM_BYTES),
    ]
    cues = (np.concatenate(hashes) >> np.uint64(64 - _CUE_BITS)).astype(np.int64)
    pairs = np.concatenate(text_idx_parts) << _CUE_BITS | cues
    pairs = np.sort(
        pairs if vocabulary is None else pairs[lookup_indices(vocabulary, cues) >= 0]
    )
    return np.divmod(pairs[find_runs(pairs)[0]], 1 << _CUE_BITS)


def _build_examples(characters: Broadcast, labelled: pa.RecordBatch) -> Columns:
    text_idx, cues = _extract_cues(characters.value.restore(Texts.of(labelled["text"])))
    counts = np.bincount(text_idx, minlength=len(labelled))
    return {"label": labelled["label"], "cues": lists(cues, counts)}
