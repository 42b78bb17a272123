"""A hash tree over the rows of a dataset, with a proof for every row that it belongs to it.

Each group of rows has a tree of its own, and the roots of the groups are the leaves of a last
tree. Every two neighbours of a level are hashed together, and a last one without neighbour
alone, until one node is left.

The trees are evaluated by time-forward processing. Nodes are numbered level by level, and a
priority queue ordered by these numbers hands each digest to its parent. Spark's sort is that
queue for whole subtrees of ``2 ** HEIGHT`` leaves, so a tree of any size takes a few rounds;
inside a subtree it is a heap. A sweep in the opposite order then hands every node the rest of
its path to the root.

Rows with a null group form a group, which comes first. Rows that are equal in order and leaf
count one by one. An empty table has no tree and gives no rows.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import grouped_prefix_sums

HEIGHT = 12

# What a digest is joined with, before and after it, to make its parent; one for each level.
STEP = "struct<before: string, after: string>"


def digest_of(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def sweep_up(digests: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """Digest of the node ``levels`` above the leaves, and all inner nodes (level, place, children) in order."""
    queue = [(1, at // 2, at, digest) for at, digest in enumerate(digests)] if levels else []
    nodes, top = [], digests[0]
    while queue:
        level, place, at, digest = heapq.heappop(queue)
        children = [digest]
        if queue and queue[0][:2] == (level, place):
            children.append(heapq.heappop(queue)[3])
        nodes.append((level, place, children))
        top = digest_of(*children)
        if level < levels:
            heapq.heappush(queue, (level + 1, place // 2, place, top))
    return top, nodes


def sweep_down(nodes: list[tuple[int, int, list[str]]], count: int, above: list[dict]) -> list[list[dict]]:
    """The path of every leaf to the root, given the path of the top node."""
    if not nodes:
        return [above]
    paths = {(nodes[-1][0], 0): above}
    for level, place, children in reversed(nodes):
        rest = paths.pop((level, place))
        for i in range(len(children)):
            step = {"before": children[0] if i else "", "after": "" if i else "".join(children[1:])}
            paths[level - 1, 2 * place + i] = [step, *rest]
    return [paths[0, at] for at in range(count)]


def levels_of(size: int, most: int) -> int:
    """Levels above ``size`` nodes of a tree, but no more than one round takes."""
    return min(most, (size - 1).bit_length())


def climb(leaves: DataFrame) -> list[DataFrame]:
    """The rounds of all trees: (tree, at, size, digest) with the place ``at`` among ``size`` nodes.

    The last has one node for each tree.
    """
    rounds = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0

    def top(key: tuple, nodes: pa.Table) -> pa.Table:
        digests = nodes.sort_by("at")["digest"].to_pylist()
        size = nodes["size"][0].as_py()
        return pa.table({"tree": [key[0].as_py()], "at": pa.array([key[1].as_py()], pa.int64()),
                         "size": pa.array([-(-size >> HEIGHT)], pa.int64()), "digest": [sweep_up(digests, levels_of(size, HEIGHT))[0]]})

    while True:
        subtree = F.shiftright("at", HEIGHT).alias("subtree")
        rounds.append(rounds[-1].select("tree", "at", "size", "digest").groupBy("tree", subtree).applyInArrow(
            top, "tree string, at long, size long, digest string"))
        if largest <= 1 << HEIGHT:
            return rounds
        largest = -(-largest >> HEIGHT)


def descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``rounds`` with their ``path``, given (tree, path, ...) for the root of every tree.

    Further columns of ``tops`` are handed down to all leaves.
    """
    handed = [c for c in tops.columns if c not in ("tree", "at", "path")]
    above = tops.withColumn("at", F.lit(0).cast("long"))
    for nodes in reversed(rounds[:-1]):
        own = [c for c in nodes.columns if c not in ("tree", "at")]
        names = ["tree", "at", *own, "path", *handed]

        def deliver(key: tuple, below: pa.Table, message: pa.Table) -> pa.Table:
            below = below.sort_by("at")
            inner = sweep_up(below["digest"].to_pylist(), levels_of(below["size"][0].as_py(), HEIGHT))[1]
            paths = sweep_down(inner, len(below), message["path"][0].as_py())
            given = [pa.array(message[c].to_pylist() * len(below), message[c].type) for c in handed]
            path = pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
            return pa.table([below["tree"], below["at"], *[below[c] for c in own], path, *given], names)

        kinds = dict(nodes.dtypes) | dict(above.dtypes)
        subtree = F.shiftright("at", HEIGHT).alias("subtree")
        above = nodes.groupBy("tree", subtree).cogroup(above.groupBy("tree", F.col("at").alias("subtree"))).applyInArrow(
            deliver, ", ".join(f"`{c}` {kinds[c]}" for c in names))
    return above


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with the place ``at`` in their ``tree`` and the tree's ``size``."""
    ordered = grouped_prefix_sums(rows.withColumn("_order", F.struct(*order)).withColumn("_one", F.lit(1).cast("long")),
                                  ["tree"], "_order", ["_one"]).withColumnRenamed("_one_before", "at")
    sizes = rows.groupBy("tree").agg(F.count("*").alias("size"))
    return ordered.drop("_order", "_one").join(sizes, "tree")


def hash_tree(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` with the columns ``subroot``, ``root`` and ``path``.

    A row's leaf is its column ``digest``. Leaves of a group ascend by ``order``.
    """
    # Sorts like the group itself, nulls first, but is never null.
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), group))
    kept = [c for c in rows.columns if c not in (group, order, "digest")]
    leaves = placed(rows.select(tree.alias("tree"), F.col(order).alias("_by"), "digest",
                                *[F.col(c).alias(f"_own_{c}") for c in kept]), ["_by", "digest"])
    groups = climb(leaves)
    roots = placed(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    last = climb(roots)
    top = last[-1].select("tree", F.array().cast(f"array<{STEP}>").alias("path"), F.col("digest").alias("root"))
    subroots = descend(last, top).select(F.col("group").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    found = descend(groups, subroots)
    return found.select(F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias(group), F.col("_by").alias(order),
                        "digest", *[F.col(f"_own_{c}").alias(c) for c in kept], "subroot", "root", "path")


def root_from(digest: str, path: str) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, F.col(digest), lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row's values, each with its length, so that no two rows give the same text."""
    def framed(value: str | Column) -> Column:
        value = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in a hash tree by language, and whether a copy of the table still matches it.

    In that copy, n_chars is one too large for a seventh of the documents, chosen by a checksum of their id.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    altered = F.col("n_chars") + F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0)
    leaf = lambda n_chars: row_digest("doc_id", "source", "lang", n_chars, "text")
    rows = hash_tree(docs.select("lang", "doc_id", leaf("n_chars").alias("digest"), leaf(altered).alias("seen")), "lang", "doc_id")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return rows.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                       root_from("seen", "path").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
