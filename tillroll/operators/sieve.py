"""Bloom filtering that lets rows unaffected by a join or deduplication skip the shuffle.

The keys of interest go into a Bloom filter, a broadcast table of at most ``2 ** WORD_BITS`` words.
It has no false negatives. The false positive rate is a few percent at five million keys and reaches
100% as the filter saturates. False positives enlarge the shuffle but never change the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize

WORD_BITS = 19

# A fingerprint's low bits select three of a word's 64 bits; its high bits are the word index.
_PICKS, _PICK_BITS = 3, 6
_FINGERPRINT = "_fingerprint"
_WORD = "_word"
_MARKS = "_marks"


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``keys_df`` and those whose key definitely is not.

    The key must have the same type in both. ``rows`` is scanned twice and should be materialized.
    """
    return _split_by_fingerprints(
        rows, key, keys_df.select(_fingerprint(key).alias(_FINGERPRINT))
    )


def split_by_duplicate_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be duplicated and those whose key is definitely unique.

    ``rows`` is scanned three times and should be materialized.
    """
    counts = rows.groupBy(_fingerprint(key).alias(_FINGERPRINT)).count()
    return _split_by_fingerprints(rows, key, counts.filter(F.col("count") > 1))


def _split_by_fingerprints(
    rows: DataFrame, key: str, fingerprints: DataFrame
) -> tuple[DataFrame, DataFrame]:
    build_fp = F.col(_FINGERPRINT)
    probe_fp = _fingerprint(key)
    bloom = fingerprints.groupBy(_word(build_fp).alias(_WORD)).agg(
        F.bit_or(_marks(build_fp)).alias(_MARKS)
    )
    joined = rows.join(
        F.broadcast(materialize(bloom, "zstd")), _word(probe_fp) == F.col(_WORD), "left"
    )
    may_match = F.col(_MARKS).bitwiseAND(_marks(probe_fp)).eqNullSafe(_marks(probe_fp))
    return joined.filter(may_match).drop(_WORD, _MARKS), joined.filter(~may_match).drop(
        _WORD, _MARKS
    )


def _fingerprint(key: str) -> Column:
    return F.xxhash64(key).bitwiseAND((1 << (WORD_BITS + _PICKS * _PICK_BITS)) - 1)


def _word(fingerprint: Column) -> Column:
    return F.shiftright(fingerprint, _PICKS * _PICK_BITS)


def _marks(fingerprint: Column) -> Column:
    one = F.lit(1).cast("bigint")
    positions = (F.shiftright(fingerprint, i * _PICK_BITS) % 64 for i in range(_PICKS))
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
