"""Seeded hashes that depend only on a row's key, never on partitioning or order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_hash(key: Column | str, seed: int) -> Column:
    """A 64-bit hash of ``key`` mixed with ``seed``; equal inputs always hash equally."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(k, F.lit(int(seed)).cast("bigint"))


def unsigned_order_key(hash_value: Column) -> Column:
    """A signed long that orders like ``hash_value`` read as an unsigned 64-bit number."""
    return hash_value.bitwiseXOR(F.lit(-(2**63)).cast("bigint"))
