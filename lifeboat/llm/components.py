"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to the
    smallest one, then its smaller neighbours. Both are aggregates and joins on a node, so a
    node with very many edges is handled like any frequent key. The number of rounds grows
    with the logarithm of the number of nodes; each is checkpointed. Edges with a null are
    skipped; an edge from a node to itself makes it known.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.where("a is not null and b is not null").select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # The largest nodes of a star have no larger neighbour; their link to the smallest stays above.
        larger = larger.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
    found = links.groupBy("a").agg(F.min("b").alias("component"))
    return nodes.join(found, nodes.node == found.a, "left").select("node", F.coalesce("component", "node").alias("component"))
