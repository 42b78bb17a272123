"""Whitening of embedding vectors: uncorrelated coordinates of unit variance.

The directions come from the vectors themselves and never from a matrix of their products,
whose rounding would hide the directions of small variance. Every task reduces its centred
vectors to a triangular matrix of at most as many rows as a vector has entries (blockwise QR);
such matrices are stacked and reduced again until one is left. The driver sees that one alone
and takes its singular values and vectors (see :mod:`lifeboat.llm.singular`).

Vectors are whole numbers (see :func:`lifeboat.llm.vectors.fixed_point`), so the mean is exact.
Each distinct vector counts once, however often it is repeated. Where vectors differ in length,
the most frequent length takes part (of equally frequent ones the longest). Directions without
variance can't be whitened and are left out, so a table of equal vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .singular import leading_directions
from .vectors import fixed_point, matrix

# Vectors for each triangular matrix of the first round, and matrices stacked in one task after it.
BLOCK_VECTORS, STACK = 1 << 16, 64

COMPONENTS = 16


@dataclass
class Whitening:
    """Whitening of vectors of ``len(sums)`` entries, fitted on ``count`` vectors with these sums."""

    count: int
    sums: list[int]
    directions: np.ndarray   # a column for each component
    variances: np.ndarray
    total_variance: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``count * x - sums``, exact."""
        near = np.array([s // self.count for s in self.sums], np.int64)
        rest = np.array([s % self.count for s in self.sums], np.int64)
        return (x - near) * self.count - rest

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.count @ self.directions / np.sqrt(self.variances)


def triangle(blocks: Iterator[np.ndarray], size: int) -> np.ndarray:
    """The triangular factor of all rows of ``blocks``, which are taken in one after another."""
    r = np.zeros((0, size))
    for block in blocks:
        r = np.linalg.qr(np.vstack([r, block]), mode="r")
    return r


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float | None]:
    """Whitening of the distinct vectors ``x``, and how far it is from exact.

    The second value is the largest difference between the covariance of the whitened vectors
    and the identity. Both are None where no vector has an entry.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "distinct-vectors")
    vectors.select("x").where(F.size("x") > 0).distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    length = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return None, None
    size, count = length
    distinct = distinct.where(F.size("x") == size)
    sums = [r.total for r in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"))
            .orderBy("pos").collect()]
    model = Whitening(count, sums, np.zeros((size, 0)), np.zeros(0), 0.0)

    def reduce(batches: Iterator[pa.RecordBatch], rows) -> Iterator[pa.RecordBatch]:
        r = triangle((rows(b) for b in batches if len(b)), size)
        block = pa.array([TaskContext.get().partitionId()] * len(r), pa.int32())
        yield pa.RecordBatch.from_arrays([block, pa.array(list(r), pa.list_(pa.float64()))], ["block", "row"])

    def first(batches):
        return reduce(batches, lambda b: model.deviations(matrix(b["x"])) / count)

    def again(batches):
        return reduce(batches, lambda b: matrix(b["row"]))

    rows, tasks = distinct.mapInArrow(first, "block int, row array<double>"), -(-count // BLOCK_VECTORS)
    while True:
        tasks = -(-tasks // STACK)
        rows = rows.repartition(tasks, F.col("block") % tasks).mapInArrow(again, "block int, row array<double>")
        if tasks == 1:
            break
    final = np.array([r.row for r in rows.collect()], float).reshape(-1, size)
    final = np.vstack([final, np.zeros((size - len(final), size))])
    values, directions = leading_directions(final, components)
    model = Whitening(count, sums, directions, values ** 2 / count, float((final ** 2).sum()) / count)
    return model, _distance_from_identity(distinct, model)


def _distance_from_identity(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry of the covariance of the whitened vectors minus the identity."""
    size = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                white = np.column_stack([model.whiten(matrix(batch["x"])), np.ones(len(batch))])
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "total"])

    summed = distinct.mapInArrow(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    total = np.array([r.total for r in summed.orderBy("at").collect()]).reshape(size + 1, size + 1) / model.count
    covariance = total[:size, :size] - np.outer(total[size, :size], total[size, :size])
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whitened_vectors(vectors: DataFrame, key: str, model: Whitening) -> DataFrame:
    """(key, component, deviation, whitened) for each vector ``x`` and component, numbered from 1.

    ``deviation`` is the squared length of ``count * x - sums``; null where it exceeds a long.
    """
    kind = vectors.schema[key].dataType.simpleString()
    size = len(model.variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not size:
                continue
            x = matrix(batch["x"])
            away = model.deviations(x)
            squares, rounded = (away * away).sum(axis=1), (away.astype(float) ** 2).sum(axis=1)
            deviation = pa.array(squares, mask=(squares < 0) | (rounded > 2.0 ** 63))
            rows = pa.array(np.repeat(np.arange(len(x)), size))
            yield pa.RecordBatch.from_arrays(
                [batch[key].take(rows), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                 deviation.take(rows), pa.array(model.whiten(x).ravel())], [key, "component", "deviation", "whitened"])

    return vectors.where(F.size("x") == len(model.sums)).select(key, "x").mapInArrow(
        whiten, f"`{key}` {kind}, component int, deviation long, whitened double")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, with the share of variance each explains.

    Embeddings that are null or hold a null, an infinity or no number are left out.
    """
    vectors = fixed_point(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding", 64, 1_000_000)
    model, error = fit_whitening(vectors)
    if model is None:
        model, error = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0), 0.0
    explained = F.element_at(F.array(*map(F.lit, (model.variances / (model.total_variance or 1.0)).tolist() or [0.0])),
                             F.col("component"))
    return whitened_vectors(vectors, "vec_id", model).select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).alias("identity_error"))
