"""Joins of a large table with a small statistics table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A statistics table with at most this many rows is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``small`` to ``big`` on ``keys``, broadcasting it only when its row count is checked.

    The count runs on the (already aggregated) small side, which is cached so that the
    join doesn't compute it again. Above the limit the
    join is left to the planner, which shuffles both sides on the keys and lets
    adaptive execution split skewed partitions.
    """
    small = small.persist()
    rows = small.count()
    side = F.broadcast(small) if rows <= max_rows else small
    return big.join(side, list(keys), how)
