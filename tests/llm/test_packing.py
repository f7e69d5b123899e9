"""Test length buckets against exhaustive search, and that batches contain each token exactly once."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_table, create_df, collect_tuples
from tillroll.llm.packing import (
    optimal_buckets,
    pack_documents,
    pack_lengths,
    token_batches,
)
from tillroll.llm.tokens import token_count, token_ids

HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9
)


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(1, 5))
def test_optimal_buckets_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = lengths = sorted(histogram)
    counts = np.array([histogram[length] for length in lengths])

    def compute_padded_size(limits):
        return counts @ [
            min(limit for limit in limits if limit >= length) for length in lengths
        ]

    limits = optimal_buckets(np.array(lengths), counts, n_buckets)
    candidates = combinations(shorter_lengths, min(n_buckets, len(lengths)) - 1)
    assert len(limits) <= n_buckets and limits == sorted(set(limits))
    assert compute_padded_size(limits) == min(
        compute_padded_size([*candidate, max_length]) for candidate in candidates
    )


def test_batches_fill_token_budget_and_are_independent_of_partitioning(
    spark, configure
):
    rng = random.Random(12)
    rows = [(doc_id, int(rng.expovariate(1 / 40))) for doc_id in range(600)]
    rows += [(700, 64)] * 300 + [(701, 5_000), (702, None), (None, 65), (None, 65)]
    lengths = create_df(spark, "doc_id long, n_tokens int", rows).withColumn(
        "piece", F.lit("theirs")
    )
    packed = pack_lengths(
        lengths, max_length=64, n_buckets=4, batch_tokens=256
    ).toArrow()

    expected = Counter(
        (doc_id, piece, offset, min(64, (total_tokens or 0) - offset))
        for doc_id, total_tokens in rows
        for piece, offset in enumerate(range(0, total_tokens or 1, 64))
    )
    assert Counter(row[:4] for row in collect_tuples(packed)) == expected
    batches = defaultdict(list)
    for *_, n_tokens, bucket, padding, batch, slot in collect_tuples(packed):
        if n_tokens:
            assert padding == bucket - n_tokens >= 0
            batches[batch, bucket].append(slot)
        else:
            assert (bucket, padding, batch, slot) == (None, 0, None, None)
    assert sorted(batch for batch, _ in batches) == list(range(len(batches)))
    for (batch, bucket), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * bucket <= 256
        assert len(slots) == 256 // bucket or (batch + 1, bucket) not in batches

    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_table(pack_lengths(lengths.repartition(5), 64, 4, 256), packed)


def test_packing_preserves_token_count_for_edge_cases(spark):
    docs = documents(spark, make_edge_case_rows()).withColumn(
        "n_tokens", F.lit("theirs")
    )
    totals = pack_documents(docs).agg(
        F.sum("n_tokens"), F.count_if(F.col("piece") == 0)
    )
    expected = docs.select(token_count(spark).alias("n")).agg(F.sum("n"), F.count("*"))
    assert collect_tuples(totals) == collect_tuples(expected)


def test_batches_match_packing_plan_and_round_trip_tokens(spark):
    docs = documents(
        spark,
        [*enumerate(text for _, text in make_edge_case_rows()), (-1, "a"), (-1, "b")],
    )
    slots, pieces_by_doc = [], defaultdict(list)
    for batch in token_batches(docs, -7, 64, 4, 512).collect():
        for seq in batch.sequences:
            assert seq.input_ids[seq.n_tokens :] == [-7] * (
                batch.bucket_length - seq.n_tokens
            )
            slots.append((seq.doc_id, seq.piece, batch.batch_id, seq.slot))
            pieces_by_doc[seq.doc_id].append((seq.piece, seq.input_ids[: seq.n_tokens]))

    plan = (
        pack_documents(docs, 64, 4, 512)
        .select("doc_id", "piece", "batch_id", "slot")
        .dropna()
    )
    assert sorted(slots) == sorted(collect_tuples(plan))
    expected = defaultdict(list)
    for doc_id, tokens in sorted(
        collect_tuples(docs.select("doc_id", token_ids(spark)))
    ):
        expected[doc_id] += tokens
    for doc_id, tokens in expected.items():
        assert [
            token for _, piece in sorted(pieces_by_doc[doc_id]) for token in piece
        ] == tokens
