"""Embedding vectors as whole numbers, so that sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether an array column is there and all its entries are finite numbers."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, entry)


def fixed_point(table: DataFrame, key: str, vector: str, scale: int, offset: int = 0) -> DataFrame:
    """(key, x) of the rows whose vector is finite; x = floor(scale * entry) + offset, as longs."""
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + F.lit(offset).cast("long"))
    return table.where(is_finite(vector)).select(key, whole.alias("x"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of a list column whose lists have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))
