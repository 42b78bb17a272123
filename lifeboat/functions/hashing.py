"""Reproducible per-row random numbers.

Spark's ``rand`` and ``randomSplit`` depend on partitioning and row order. Every
sampling decision here instead comes from a hash of a seed and the row's key,
so a rerun on any cluster layout makes the same choice. The hash is the first
eight hex digits of ``md5(seed || ':' || key)`` read as an unsigned 32-bit
integer; any SQL engine with ``md5`` computes the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32  # row_hash values lie in [0, HASH_RANGE)


def row_hash(seed: str | int, key: str | Column) -> Column:
    """Uniform integer in [0, 2^32) from a seed and a key column."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def row_uniform(seed: str | int, key: str | Column) -> Column:
    """Uniform double in [0, 1) from a seed and a key column."""
    return row_hash(seed, key) / F.lit(float(HASH_RANGE))
