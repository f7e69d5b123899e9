"""Share corpus-wide fingerprint statistics with every block, using four bytes per fingerprint.

Each fingerprint is truncated to a token: a bucket ID and a 32-bit key that distinguishes it from
the million other tokens in that bucket. The bucket count scales with the corpus, so about one token
in 4,000 has a hash collision at any size. Collisions can only overestimate a fingerprint's
frequency, which adds work for downstream filters but does not change their results.

A block sends one request to each bucket, containing its tokens and a value for each. The bucket
computes a response for every token and returns only the nonzero responses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import (
    flatten_list_column,
    lookup_indices,
    list_lengths,
    lists,
    lengths_to_segment_ids,
    find_runs,
)
from tillroll.llm.frames import Columns, make_table_builder

TOKEN_MESSAGE_SCHEMA = "block long, bucket int, keys array<int>, values array<int>"
TOKENS_PER_BUCKET = 1 << 20


@dataclass(frozen=True)
class TokenPartitioner:
    """Hash-partition fingerprints into ``buckets`` buckets, numbered from ``first_bucket``."""

    buckets: int
    first_bucket: int = 0

    @classmethod
    def sized_for(
        cls, n_fingerprints: float, after: TokenPartitioner | None = None
    ) -> TokenPartitioner:
        """Size a partitioner for about ``n_fingerprints``, with bucket IDs following ``after``."""
        first_bucket = after.first_bucket + after.buckets if after else 0
        return cls(int(n_fingerprints // TOKENS_PER_BUCKET) + 1, first_bucket)

    def tokens(self, fingerprints: np.ndarray) -> np.ndarray:
        """Pack each fingerprint's bucket ID (high 32 bits) and key (low 32 bits) into a token."""
        bucket = (fingerprints >> np.uint64(32)).astype(
            np.int64
        ) % self.buckets + self.first_bucket
        return bucket << 32 | fingerprints.astype(np.uint32)


def ballots(block_id: int, tokens: np.ndarray, values: np.ndarray) -> Columns:
    """Build one request row per bucket from a block's sorted tokens."""
    run_starts, lengths = find_runs(tokens >> 32)
    return {
        "block": np.full(len(run_starts), block_id),
        "bucket": tokens[run_starts] >> 32,
        "keys": lists(tokens.astype(np.int32), lengths),
        "values": lists(values.astype(np.int32), lengths),
    }


def resolve_token_requests(
    requests_df: DataFrame, reducer: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """Aggregate requests by bucket and return the nonzero responses in the same schema.

    ``reducer(token_ids, values)`` receives a bucket's entries sorted by dense, zero-based token ID
    and returns one response per ID.
    """
    build_table = make_table_builder(TOKEN_MESSAGE_SCHEMA)

    def resolve_bucket(bucket):
        keys = flatten_list_column(bucket["keys"])
        # Sorting keys with their index packed into the low 32 bits is much faster than argsort.
        packed = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
        order = packed & 0xFFFFFFFF
        token_ids = lengths_to_segment_ids(find_runs(packed >> 32)[1])
        responses = np.empty(len(keys), np.int32)
        responses[order] = reducer(
            token_ids, flatten_list_column(bucket["values"])[order]
        )[token_ids]

        nonzero = np.flatnonzero(responses)
        request_ids = np.searchsorted(
            np.cumsum(list_lengths(bucket["keys"])), nonzero, "right"
        )
        run_starts, lengths = find_runs(request_ids)
        routing = {
            name: bucket[name].take(request_ids[run_starts])
            for name in ("block", "bucket")
        }
        payload = {"keys": keys[nonzero], "values": responses[nonzero]}
        return build_table(
            routing | {name: lists(array, lengths) for name, array in payload.items()}
        )

    return requests_df.groupBy("bucket").applyInArrow(
        resolve_bucket, TOKEN_MESSAGE_SCHEMA
    )


def lookup_token_responses(tokens: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Look up the response for each of a block's tokens, defaulting to zero."""
    bucket = np.repeat(responses["bucket"].to_numpy(), list_lengths(responses["keys"]))
    response_tokens = bucket.astype(np.int64) << 32 | flatten_list_column(
        responses["keys"]
    ).astype(np.uint32)
    return np.append(flatten_list_column(responses["values"]), 0)[
        lookup_indices(response_tokens, tokens)
    ]
