"""Fitted encoders and scalers.

Fitting collects only model-sized statistics (a mean, a deviation, a short
vocabulary); applying them is a projection with the statistics as literals, so
scoring never joins back to the training table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A vocabulary larger than this is refused: one-hot columns must stay model-sized.
MAX_LEVELS = 1000


def vocabulary(df: DataFrame, column: Column, max_levels: int = MAX_LEVELS) -> list:
    """Sorted distinct non-null values of an expression, refusing oversized vocabularies."""
    levels = (df.select(column.alias("_lv")).where(F.col("_lv").isNotNull()).distinct()
              .limit(max_levels + 1).collect())
    if len(levels) > max_levels:
        raise ValueError(f"vocabulary has more than {max_levels} levels; use a hashed encoding")
    return sorted(r["_lv"] for r in levels)


def one_hot_columns(value: Column, levels: Sequence, prefix: str) -> list[Column]:
    """One 0/1 column per level; null and unseen values give 0 everywhere."""
    return [F.coalesce((value == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{prefix}_{lv}")
            for lv in levels]


def fit_moments(df: DataFrame, columns: Sequence[str], population: bool = True) -> dict:
    """Mean and deviation of each column over non-null values."""
    dev = F.stddev_pop if population else F.stddev_samp
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), dev(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standardized(value: Column, mean: float | None, dev: float | None) -> Column:
    """z-score with fitted moments; a zero deviation leaves ``value - mean``."""
    if mean is None:
        return F.lit(None).cast("double")
    centred = value.cast("double") - F.lit(float(mean))
    if not dev:
        return centred
    return centred / F.lit(float(dev))


def fit_range(df: DataFrame, column: Column) -> tuple[float | None, float | None]:
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def min_max_scaled(value: Column, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo) with a fitted range; 0 when the range is empty."""
    if lo is None or hi is None or hi == lo:
        return F.when(value.isNotNull(), F.lit(0.0))
    return (value.cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))


def map_codes(value: Column, codes: Mapping, default=None) -> Column:
    """Dictionary lookup; values outside the dictionary become ``default``."""
    expr = F.lit(default)
    for k, v in reversed(list(codes.items())):
        expr = F.when(value == F.lit(k), F.lit(v)).otherwise(expr)
    return expr


def label_codes(df: DataFrame, column: Column, classes: Sequence | None = None) -> Column:
    """Index of each value among the sorted classes (fitted from ``df`` when not given).

    Values outside the classes become null.
    """
    levels = list(classes) if classes is not None else vocabulary(df, column)
    return map_codes(column, {lv: i for i, lv in enumerate(levels)})


def label_binarized(df: DataFrame, column: Column, classes: Sequence | None = None) -> Column:
    """0/1 code of a two-class column: the larger class in sorted order is 1."""
    levels = list(classes) if classes is not None else vocabulary(df, column)
    if len(levels) != 2:
        raise ValueError(f"expected two classes, found {len(levels)}: {levels[:5]}")
    return label_codes(df, column, levels)
