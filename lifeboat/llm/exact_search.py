"""The rows of a table with the highest inner products to given vectors, exact.

Queries are dealt into tiles and candidates into shards, and each pair of a tile and a shard
is one task's matrix product. Of every product only the best few per query are kept, and
lists of several shards are merged in rounds, so no task ever holds all results of a query.

Vectors are whole numbers (see :func:`lifeboat.llm.vectors.fixed_point`), so equal scores are
told apart by the smaller id for certain. A query never finds the row of its own id. Only
vectors of the same length are compared. Rows with a null id take no part. Where a query's id
is repeated, its largest vector asks; repeated candidates may all be found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .vectors import fixed_point, matrix

# Numbers in a tile or shard, candidates in a product, queries in a product.
BLOCK_NUMBERS, COLUMNS, ROWS = 1 << 22, 8_192, 256
# Shards have at least so many rows, even if some cores get none.
LEAST_ROWS = 2_048
# Lists merged in one round.
FAN_IN = 16

FOUND = pa.struct([("behind", pa.int64()), ("vec_id", pa.int64())])
NOTHING = pa.schema([("query_id", pa.int64()), ("shard", pa.int32()), ("best", pa.list_(FOUND))]).empty_table()


def best_of_product(queries: np.ndarray, candidates: np.ndarray, own: list[slice], k: int) -> Iterator[tuple[int, int, int]]:
    """(query, candidate, score) of the k best candidates of every query; among equal scores the first ones.

    ``own`` has the candidates that each query must not find.
    """
    width = len(candidates)
    most = lambda x: int(max(abs(int(x.max())), abs(int(x.min()))))
    if most(queries) * most(candidates) * queries.shape[1] * width < 2 ** 52:
        # Score and place in one number, which a double still holds exactly.
        ranked = queries.astype(float) @ candidates.astype(float).T * width + np.arange(width - 1, -1, -1)
        for row, skip in zip(ranked, own):
            row[skip] = -np.inf
        chosen = np.argpartition(ranked, -k, axis=1)[:, -k:] if k < width else np.tile(np.arange(width), (len(queries), 1))
        for at, places in enumerate(chosen):
            for place in places:
                if (value := ranked[at, place]) > -np.inf:
                    yield at, int(place), int(value) // width
        return
    whole = candidates.tolist()
    for at, query in enumerate(queries.tolist()):
        places = (p for p in range(width) if not own[at].start <= p < own[at].stop)
        scored = ((sum(a * b for a, b in zip(query, whole[p])), -p) for p in places)
        yield from ((at, -p, score) for score, p in heapq.nlargest(k, scored))


def top_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` candidates with the highest scores, for each query.

    Both tables have ``vec_id`` (long) and ``x``. Ranks count from 1.
    """
    queries = queries.where("vec_id is not null").groupBy("vec_id").agg(F.max("x").alias("x"))
    candidates = candidates.where("vec_id is not null").select("vec_id", "x")
    rows, size = candidates.agg(F.count("*"), F.max(F.size("x"))).first()
    block = max(1, BLOCK_NUMBERS // max(size or 1, 1))
    cores = queries.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-rows // block), min(cores, -(-rows // LEAST_ROWS)), 1)
    tiles = -(-queries.count() // block) or 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Columns with names of their own: both sides may come from one table.
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("x").alias("query"), F.size("x").alias("size"),
                           dealt(tiles).alias("tile"), every(shards).alias("shard"))
    offered = candidates.select("vec_id", "x", F.size("x").alias("size"), dealt(shards).alias("shard"),
                                every(tiles).alias("tile"))
    key = ["size", "tile", "shard"]

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return NOTHING
        shard, best = key[2].as_py(), {}
        right = right.take(np.argsort(right["vec_id"].to_numpy()))
        ids = right["vec_id"].to_numpy()
        query_ids = left["query_id"].to_numpy()
        x, y = (matrix(c) if key[0].as_py() else np.zeros((len(c), 1), np.int64) for c in (left["query"], right["x"]))
        for start in range(0, len(ids), COLUMNS):
            part = ids[start:start + COLUMNS]
            for at in range(0, len(query_ids), ROWS):
                wanted = query_ids[at:at + ROWS]
                own = [slice(a, b) for a, b in zip(np.searchsorted(part, wanted), np.searchsorted(part, wanted, "right"))]
                for query, place, score in best_of_product(x[at:at + ROWS], y[start:start + COLUMNS], own, k):
                    best.setdefault(at + query, []).append((-score, int(part[place])))
            best = {query: heapq.nsmallest(k, found) for query, found in best.items()}
        found = [{"behind": b, "vec_id": i} for query in best for b, i in best[query]]
        sizes = [len(found) for found in best.values()]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(found, FOUND))
        return pa.table({"query_id": query_ids[list(best)].astype(np.int64), "shard": pa.array([shard] * len(best), pa.int32()),
                         "best": lists})

    lists = asked.groupBy(*key).cogroup(offered.groupBy(*key)).applyInArrow(
        search, "query_id long, shard int, best array<struct<behind: long, vec_id: long>>")
    while shards > 1:
        shards = -(-shards // FAN_IN)
        lists = lists.groupBy("query_id", (F.col("shard") % shards).alias("shard")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    return lists.select("query_id", F.posexplode("best").alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", (-F.col("found.behind")).alias("score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 best matches among all embeddings for every embedding whose id is divisible by 50.

    Embeddings that are null or hold a null, an infinity or no number take no part.
    """
    vectors = fixed_point(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding", 256)
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors, 5)
