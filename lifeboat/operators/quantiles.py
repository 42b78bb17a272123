"""Exact, interpolated quantiles of a column without holding it in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one final task, which is fine for ages (a few hundred distinct values) but not
for a continuous column over billions of rows. :func:`exact_quantiles` brackets
each needed order statistic with ``percentile_approx``, counts the rows at and
between the ends of the bracket, and repeats inside the part that holds the rank.
Each round leaves about ``2 / accuracy`` of the rows, or ends on a tied value, so
three or four rounds settle any table. Only the last few rows are collected.

Every task sends a sketch with about ``accuracy`` values per rank to the one task that merges
them, so a coarse bracket and one more round read far less there than a fine bracket.

Quantiles interpolate linearly between the order statistics at
``floor(p·(n-1))`` and ``ceil(p·(n-1))``, as in Spark's ``percentile``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# So few rows of a bracket are sorted and read.
LAST_ROWS = 1_000


@dataclass
class _Span:
    """Values strictly between ``low`` and ``high``, with ``before`` rows below them."""

    low: float | None
    high: float | None
    before: int
    size: int

    def holds(self) -> Column:
        above = F.lit(True) if self.low is None else F.col("v") > self.low
        return above if self.high is None else above & (F.col("v") < self.high)


def order_statistics(values: DataFrame, ranks: Sequence[int], n: int, accuracy: int) -> dict[int, float]:
    """The values ``v`` at 0-based ``ranks`` of ``n`` non-null rows."""
    found: dict[int, float] = {}
    spans = {k: _Span(None, None, 0, n) for k in ranks}
    while spans:
        for k in [k for k, span in spans.items() if span.size <= LAST_ROWS]:
            span = spans.pop(k)
            rows = values.where(span.holds()).orderBy("v").limit(LAST_ROWS).collect()
            found[k] = float(rows[k - span.before]["v"])
        if not spans:
            break
        brackets = []
        for k, span in spans.items():
            share = (k - span.before) / span.size
            ends = [max(0.0, share - 1.0 / accuracy), min(1.0, share + 1.0 / accuracy)]
            brackets.append(F.percentile_approx(F.when(span.holds(), F.col("v")), ends, accuracy).alias(f"q{k}"))
        ends = values.agg(*brackets).first()
        counts = []
        for k, span in spans.items():
            lo, hi = ends[f"q{k}"]
            at = F.when(F.col("v") < lo, 0).when(F.col("v") == lo, 1).when(F.col("v") < hi, 2).when(
                F.col("v") == hi, 3)
            counts += [F.count_if(span.holds() & (at == i)).alias(f"c{k}_{i}") for i in range(4)]
        counted = values.agg(*counts).first()
        for k, span in list(spans.items()):
            lo, hi = ends[f"q{k}"]
            below, at_lo, between, at_hi = (counted[f"c{k}_{i}"] for i in range(4))
            rank = k - span.before
            if rank < below:
                spans[k] = _Span(span.low, lo, span.before, below)
            elif rank < below + at_lo:
                found[k] = lo
            elif rank < below + at_lo + between:
                spans[k] = _Span(lo, hi, span.before + below + at_lo, between)
            elif rank < below + at_lo + between + at_hi:
                found[k] = hi
            else:
                passed = below + at_lo + between + at_hi
                spans[k] = _Span(hi, span.high, span.before + passed, span.size - passed)
            if k in found:
                del spans[k]
    return found


def exact_quantiles(df: DataFrame, column: str | Column, probs: Sequence[float],
                    accuracy: int = 1_000) -> list[float | None]:
    """Exact interpolated quantiles of the non-null values of ``column``."""
    col = F.col(column) if isinstance(column, str) else column
    values = df.select(col.cast("double").alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return [None for _ in probs]
    places = [p * (n - 1) for p in probs]
    ranks = {k for place in places for k in (math.floor(place), math.ceil(place))}
    stats = order_statistics(values, sorted(ranks), n, accuracy)
    return [stats[math.floor(place)] + (place - math.floor(place)) * (stats[math.ceil(place)] - stats[math.floor(place)])
            for place in places]


def exact_median(df: DataFrame, column: str | Column) -> float | None:
    return exact_quantiles(df, column, [0.5])[0]
