"""Reproducible splits, folds and batches keyed by a row hash.

Every assignment depends only on a seed and the row key, never on partitioning
or file order. Exact sizes (a fixed training count, class-balanced folds,
full batches) need ranks; those come from :func:`bucketed_rank`, which never
windows over a whole table or a whole class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import row_hash
from .ranking import bucketed_rank


def _hash_bucket(h: Column) -> Column:
    """Top 16 bits of a 32-bit row hash: non-decreasing in the hash."""
    return F.shiftright(h, 16)


def hash_split(df: DataFrame, key: str, fraction: float, seed: int | str,
               names: tuple[str, str] = ("train", "valid")) -> DataFrame:
    """Add ``split``: the first name for about ``fraction`` of the keys."""
    h = row_hash(seed, key)
    threshold = int(fraction * (1 << 32))
    return df.withColumn("split", F.when(h < F.lit(threshold), F.lit(names[0]))
                         .otherwise(F.lit(names[1])))


def hash_rank(df: DataFrame, key: str, seed: int | str, partition_by: Sequence[str] = (),
              name: str = "rank0") -> DataFrame:
    """0-based rank by (row hash, key) within ``partition_by``."""
    h = row_hash(seed, key)
    with_h = df.withColumn("_h", h)
    ranked = bucketed_rank(with_h, list(partition_by), _hash_bucket(F.col("_h")),
                           [F.col("_h"), F.col(key)], name=name)
    return ranked.drop("_h")


def exact_fraction_split(df: DataFrame, key: str, fraction: float, seed: int | str,
                         names: tuple[str, str] = ("train", "valid")) -> DataFrame:
    """Exactly ``floor(fraction · n)`` keys, those with the smallest hashes, get the first name."""
    n = df.count()
    cut = int(fraction * n)
    ranked = hash_rank(df, key, seed, name="_rank")
    return ranked.withColumn("split", F.when(F.col("_rank") < cut, F.lit(names[0]))
                             .otherwise(F.lit(names[1]))).drop("_rank")


def stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int | str) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each label value, rank by hash, then ``rank mod k``."""
    ranked = hash_rank(df, key, seed, partition_by=[label], name="_rank")
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")


def ordered_folds(df: DataFrame, key: str, label: str, k: int) -> DataFrame:
    """Add ``fold``: within each label value, the n-th row by ``key`` gets fold ``n mod k``.

    Keys are bucketed by equal-width ranges between their minimum and maximum,
    which is non-decreasing in the key.
    """
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    span = max(1, (hi - lo) if lo is not None else 1)
    width = max(1, -(-span // (1 << 16)))
    bucket = F.floor((F.col(key) - F.lit(lo or 0)) / F.lit(width)).cast("long")
    ranked = bucketed_rank(df, [label], bucket, [F.col(key)], name="_rank")
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")


def fixed_batches(df: DataFrame, key: str, size: int, seed: int | str) -> DataFrame:
    """Consecutive batches of exactly ``size`` rows in hash order; the remainder is dropped."""
    n = df.count()
    full = (n // size) * size
    ranked = hash_rank(df, key, seed, name="_rank")
    return (ranked.where(F.col("_rank") < full)
            .withColumn("batch", (F.col("_rank") / size).cast("long").alias("batch"))
            .drop("_rank"))


def holdout_largest(df: DataFrame, key: str, n: int,
                    names: tuple[str, str] = ("train", "valid")) -> DataFrame:
    """The ``n`` largest keys get the second name; found by a top-k, not a sort."""
    top = df.select(key).orderBy(F.col(key).desc()).limit(n).agg(F.min(key).alias("_cut"))
    cut = top.first()["_cut"]
    if cut is None:
        return df.withColumn("split", F.lit(names[1]))
    return df.withColumn("split", F.when(F.col(key) >= F.lit(cut), F.lit(names[1]))
                         .otherwise(F.lit(names[0])))
