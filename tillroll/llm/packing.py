"""Build training batches with length bucketing to minimise padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.llm.tokens import token_count, token_ids
from tillroll.operators.joins import lookup
from tillroll.operators.repeat import repeat_rows
from tillroll.operators.selection import first_per_key
from tillroll.session import shuffle_partitions
from tillroll.sources.scratch import materialize

MAX_LENGTH = 2048
N_BUCKETS = 16
BATCH_TOKENS = 65_536


def pack_documents(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    vocabulary_path: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Count each document's tokens and assign them to batches with :func:`pack_lengths`."""
    n_tokens = token_count(docs.sparkSession, vocabulary_path).alias("n_tokens")
    return pack_lengths(
        docs.select("doc_id", n_tokens), max_length, n_buckets, batch_tokens, seed
    )


def pack_lengths(
    lengths: DataFrame,
    max_length: int,
    n_buckets: int,
    batch_tokens: int,
    seed: int = 0,
) -> DataFrame:
    """Split documents, given as ``(doc_id, n_tokens)``, into chunks and assign each to a batch.

    A document is split into chunks of ``max_length`` tokens plus a remainder. Each chunk is padded
    to its bucket length, and the bucket lengths minimise total padding across the corpus. Within a
    bucket, chunks are shuffled using ``seed`` and grouped into batches of at most ``batch_tokens``
    padded tokens; only the last batch of a bucket may have empty slots.

    Returns one row per chunk with only these columns: ``doc_id``, ``piece``, ``first_token``,
    ``n_tokens``, ``bucket_length``, ``n_padding``, ``batch_id`` (consecutive from 0) and ``slot``.
    Null ids and duplicate rows are packed like any other row. A document with a zero or null token
    count produces one row with a null bucket and batch.
    """
    _validate_sizes(max_length, n_buckets, batch_tokens)
    total_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(
        F.lit(0), F.greatest(total_tokens - 1, F.lit(0)), F.lit(max_length)
    )
    exploded_starts = F.posexplode(starts).alias("piece", "first_token")
    chunk_length = F.least(total_tokens - F.col("first_token"), F.lit(max_length))
    chunks = materialize(
        lengths.select("doc_id", "n_tokens", exploded_starts).withColumn(
            "n_tokens", chunk_length
        )
    )

    non_empty = chunks.filter(F.col("n_tokens") > 0)
    batched = _assign_batches(_assign_buckets(non_empty, n_buckets), batch_tokens, seed)
    empty = chunks.filter(F.col("n_tokens") == 0)
    return batched.unionByName(empty, allowMissingColumns=True).select(
        "doc_id",
        "piece",
        "first_token",
        "n_tokens",
        "bucket_length",
        F.coalesce(F.col("bucket_length") - F.col("n_tokens"), F.lit(0)).alias(
            "n_padding"
        ),
        "batch_id",
        "slot",
    )


def token_batches(
    docs: DataFrame,
    pad_id: int,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    vocabulary_path: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one training-ready row of token ids for each batch of :func:`pack_documents`.

    Each row has ``batch_id``, ``bucket_length`` and ``sequences`` ordered by slot. Each sequence
    has ``doc_id``, ``piece``, ``n_tokens`` and ``input_ids`` padded with ``pad_id``.
    """
    _validate_sizes(max_length, n_buckets, batch_tokens)
    starts = F.sequence(F.lit(1), F.size("tokens"), F.lit(max_length))
    exploded_chunks = F.posexplode(
        F.transform(starts, lambda start: F.slice("tokens", start, max_length))
    )
    chunks = materialize(
        docs.select(
            "doc_id", token_ids(docs.sparkSession, vocabulary_path).alias("tokens")
        )
        .filter(F.size("tokens") > 0)
        .select("doc_id", exploded_chunks.alias("piece", "tokens"))
        .withColumn("n_tokens", F.size("tokens").cast("long"))
        .withColumn("digest", F.sha1(F.to_json("tokens")))
    )
    # Drop the token arrays during batch assignment, then join them back on the digest.
    batched = _assign_batches(
        _assign_buckets(chunks.drop("tokens"), n_buckets), batch_tokens, seed
    )
    tokens_by_digest = first_per_key(
        chunks.select("digest", "tokens"), ["digest"], ["digest"]
    )
    n_padding = (F.col("bucket_length") - F.col("n_tokens")).cast("int")
    padded = F.concat("tokens", F.array_repeat(F.lit(pad_id), n_padding))
    sequence = F.struct(
        "slot", "doc_id", "piece", "n_tokens", padded.alias("input_ids")
    )
    return (
        lookup(batched, tokens_by_digest, "digest")
        .groupBy("batch_id", "bucket_length")
        .agg(F.sort_array(F.collect_list(sequence)).alias("sequences"))
    )


def optimal_buckets(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return at most ``n_buckets`` bucket lengths that minimise padding for a length histogram.

    ``lengths`` must be ascending. Ties favour lower boundaries, compared from the largest down.
    """
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    # min_tokens[b, i]: the minimum padded token count for the first i lengths in b buckets.
    min_tokens = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_tokens[0, 0] = 0
    splits = np.zeros(min_tokens.shape, np.int64)
    for end, length in enumerate(lengths, start=1):
        costs = min_tokens[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        splits[1:, end], min_tokens[1:, end] = costs.argmin(axis=1), costs.min(axis=1)

    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = splits[bucket, end]
    return boundaries[::-1]


def _validate_sizes(max_length: int, n_buckets: int, batch_tokens: int) -> None:
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )


def _assign_buckets(chunks: DataFrame, n_buckets: int) -> DataFrame:
    """Add each chunk's ``bucket_length``. Collects at most one histogram row per length."""
    histogram = chunks.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    boundaries = optimal_buckets(
        *(column.to_numpy() for column in histogram.columns), n_buckets
    )
    eligible_buckets = F.filter(
        F.lit(boundaries).cast("array<long>"),
        lambda boundary: boundary >= F.col("n_tokens"),
    )
    return chunks.withColumn("bucket_length", F.get(eligible_buckets, 0))


def _assign_batches(chunks: DataFrame, batch_tokens: int, seed: int) -> DataFrame:
    """Number each bucket's chunks in hash order, and derive ``batch_id`` and ``slot`` from that.

    Buckets can be heavily skewed, so each is sorted in partitions (stripes) keyed by the leading
    bits of the hash. Each stripe is offset by the number of chunks in earlier stripes, so the
    numbering is independent of the stripe count.
    """
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "piece", "n_tokens")
    stripe_bits = shuffle_partitions(chunks).bit_length() + 1
    distinct_chunks = materialize(
        chunks.groupBy(*chunks.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("stripe", F.shiftright(sort_hash, 64 - stripe_bits))
    )
    stripe_keys = ["bucket_length", "stripe"]
    stripe_sizes = materialize(
        distinct_chunks.groupBy(*stripe_keys).agg(F.sum("copies").alias("size"))
    )

    # Safe to collect: there is only one row per bucket.
    batch_offsets, n_batches = {}, 0
    for length, size in sorted(
        stripe_sizes.groupBy("bucket_length").sum("size").collect()
    ):
        batch_offsets[length], n_batches = n_batches, n_batches - (
            -size // (batch_tokens // length)
        )
    batch_offset_map = F.map_from_arrays(
        *(
            F.lit(list(items)).cast("array<long>")
            for items in (batch_offsets, batch_offsets.values())
        )
    )

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(column)

    stripe_offset = sum_preceding(
        "size", Window.partitionBy("bucket_length").orderBy("stripe")
    )
    stripe_window = Window.partitionBy(*stripe_keys).orderBy(sort_hash, *chunks.columns)
    numbered = lookup(
        distinct_chunks.withColumn("in_stripe", sum_preceding("copies", stripe_window)),
        stripe_sizes.select(*stripe_keys, stripe_offset.alias("earlier")),
        stripe_keys,
    )
    singletons = numbered.filter(F.col("copies") == 1).withColumnRenamed(
        "copies", "copy_no"
    )
    duplicates = repeat_rows(numbered.filter(F.col("copies") > 1), "copies")

    row_index = F.col("earlier") + F.col("in_stripe") + F.col("copy_no") - 1
    batch_size = F.floor(batch_tokens / F.col("bucket_length"))
    batch_id = batch_offset_map[F.col("bucket_length")] + F.floor(
        row_index / batch_size
    )
    return singletons.unionByName(duplicates).withColumns(
        {"batch_id": batch_id, "slot": row_index % batch_size}
    )
