"""Compact key hashes with low shuffle overhead."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_BITS = 20


def short_hash(*keys: Column | str) -> Column:
    """Return a truncated hash of the keys for use as a leading sort column.

    IDs share long prefixes ("ORD000..."), which defeats Spark's eight-byte sort prefix. Sorting by
    a hash first lets that prefix resolve nearly every comparison. Random bits do not compress in a
    shuffle, so the hash range is limited to roughly the number of keys per task.
    """
    return F.xxhash64(*keys).bitwiseAND((1 << _HASH_BITS) - 1)
