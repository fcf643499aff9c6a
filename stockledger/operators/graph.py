"""Connected components over an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.session import cut_lineage

#: Links that one task joins in memory; a larger graph first shrinks in distributed rounds.
SMALL_GRAPH = 200_000


def join_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``node`` and the least node reachable from it (``next``), over all batches' links."""
    parts = list(batches)
    if not parts:
        return
    links = pd.concat(parts)
    codes, nodes = pd.factorize(pd.concat([links["a"], links["b"]]), sort=True)
    root = np.arange(len(nodes))
    a, b = codes[:len(links)], codes[len(links):]
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "next": nodes[root]})


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) of every node in ``edges``.

    While there are more than :data:`SMALL_GRAPH` links, every node moves to the first of
    its neighbours and itself in an order drawn anew from a hash, and the links follow.
    That merges a constant share of the nodes whatever the graph's shape, so the rounds grow
    with the logarithm of the node count, also along chains.  One task joins the rest.  Each
    round's tables are written to the checkpoint folder.  Null ends and links of a node to
    itself link nothing; a node that has no other link is its own component.  An empty table
    gives an empty result.
    """
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    links = cut_lineage(ends.where("a <> b").distinct())
    moves = []
    while links.count() > SMALL_GRAPH:
        def drawn(node, turn=len(moves) + 1):
            return F.struct(F.xxhash64(F.lit(turn), node), node.alias("node"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = cut_lineage(
            both.groupBy("a").agg(F.min(drawn(F.col("b"))).alias("near"))
            .select(F.col("a").alias("node"),
                    F.least("near", drawn(F.col("a")))["node"].alias("next")))
        moves.append(move)
        links = cut_lineage(
            links.join(move.toDF("a", "next_a"), "a").join(move.toDF("b", "next_b"), "b")
            .where("next_a <> next_b")
            .select(F.least("next_a", "next_b").alias("a"),
                    F.greatest("next_a", "next_b").alias("b")).distinct())
    kind = links.schema["a"].dataType.simpleString()
    moves.append(links.coalesce(1).mapInPandas(join_links, f"node {kind}, next {kind}"))
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    placed = nodes.withColumn("place", F.col("node"))
    for move in moves:
        placed = (placed.join(move.toDF("place", "next"), "place", "left")
                  .select("node", F.coalesce("next", "place").alias("place")))
    placed = cut_lineage(placed)
    if len(moves) == 1:
        return placed.toDF("node", "component")
    least = placed.groupBy("place").agg(F.min("node").alias("component"))
    return placed.join(least, "place").select("node", "component")
