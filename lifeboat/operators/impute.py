"""Missing-value imputers: group medians with fallbacks, donor medians, hashed draws.

Statistics are fitted on the labelled rows only; the per-group tables hold one
row per group (bounded by the product of the key cardinalities) and are joined
back on the group keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import row_hash
from .joins import join_small


def group_medians(df: DataFrame, value: str, by: Sequence[str], name: str = "_group_median"
                  ) -> DataFrame:
    """Interpolated median of the non-null values per group.

    Spark's exact median keeps a count per distinct value of each group, so it
    suits columns with few distinct values such as ages.
    """
    return (df.where(F.col(value).isNotNull()).groupBy(*by)
            .agg(F.median(value).alias(name)))


def fill_by_group(df: DataFrame, value: str, medians: DataFrame, by: Sequence[str],
                  fallback: float | None, name: str = "_group_median") -> DataFrame:
    """Add ``_filled`` and ``_source``: known value, else the group's median, else ``fallback``.

    Null group keys never match, so such rows take the fallback.
    """
    joined = join_small(df, medians, by)
    fb = F.lit(fallback).cast("double")
    return (joined
            .withColumn("_source", F.when(F.col(value).isNotNull(), F.lit("known"))
                        .when(F.col(name).isNotNull(), F.lit("group"))
                        .otherwise(F.lit("global")))
            .withColumn("_filled", F.coalesce(F.col(value).cast("double"), F.col(name), fb))
            .drop(name))


def hashed_integer(seed: int | str, key: str | Column, lo: int, hi: int) -> Column:
    """Whole number in [lo, hi) chosen by a row hash of (seed, key); ``lo`` if the range is empty."""
    width = hi - lo
    if width <= 0:
        return F.lit(lo)
    return (F.lit(lo) + F.pmod(row_hash(seed, key), F.lit(width))).cast("int")
