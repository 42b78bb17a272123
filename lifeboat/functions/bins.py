"""Binning expressions: fixed right-closed edges, labelled bands, rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def right_closed_code(value: str | Column, edges: Sequence[float], first_code: int = 0) -> Column:
    """Code of the right-closed band holding ``value``.

    ``value <= edges[0]`` gives ``first_code``, ``edges[i-1] < value <= edges[i]``
    gives ``first_code + i``, and values above the last edge get
    ``first_code + len(edges)``. Null stays null.
    """
    v = _col(value)
    expr = F.lit(first_code + len(edges))
    for i in range(len(edges) - 1, -1, -1):
        expr = F.when(v <= F.lit(edges[i]), F.lit(first_code + i)).otherwise(expr)
    return F.when(v.isNotNull(), expr)


def right_closed_label(value: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed band; ``labels`` has one more entry than ``edges``."""
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have exactly one entry more than edges")
    code = right_closed_code(value, edges)
    # Guard the lookup explicitly: a null code must give a null label.
    return F.when(_col(value).isNotNull(),
                  F.element_at(F.array(*[F.lit(x) for x in labels]), code + 1))


def round_half_up(value: str | Column, step: float) -> Column:
    """Round to the nearest multiple of ``step``, halves up."""
    v = _col(value)
    return F.floor(v / F.lit(step) + F.lit(0.5)) * F.lit(step)
