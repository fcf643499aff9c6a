"""The tree of shared conversation beginnings, with totals for each of its nodes.

A node is a distinct sequence of first turns; the root is the empty sequence.  Conversations
that start with a node's turns are its members, and a model that reads them one after the
other can keep what it computed for the node.

Both steps work on depths cut in half, the halves in half, and so on, all parts of one size
at once.  Naming starts from single turns: the name of the sequence at a cut goes before the
names in the part below it, so that parts of twice the depth are named.  Totals start from
single nodes: each tree below a cut adds its total to the nodes above the cut on its path.
So a conversation of n turns takes about log n steps, not n.

Turns are ordered by ``turn``, null first, then by role and text, and numbered anew; null
roles and texts count as empty.  A repeated row is one more turn.  Conversations without turns
end at the root.  Without any conversation there is no node.  Columns other than ``conv_id``,
``turn``, ``role`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.tables import stored, utf8

IDS_AT_ONCE = 10_000


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``depth`` in the conversation, from 1, and no null texts."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return turns.select("conv_id", "turn", utf8("role"), utf8("text")).withColumn(
        "depth", F.row_number().over(order).cast("long")).drop("turn")


def sequence_names(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, with the ``name`` of its first turns."""
    own = F.md5(F.concat_ws("", F.length("role"), F.lit(":"), "role", "text"))
    steps = numbered_turns(turns).select(
        "conv_id", "depth", own.alias("name"), F.length("text").cast("long").alias("chars"))
    roots = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"),
                                 F.lit("").alias("name"), F.lit(0).cast("long").alias("chars"))
    named = stored(roots.unionByName(steps), "turns")
    deepest, width = named.agg(F.max("depth")).first()[0] or 0, 1
    while width <= deepest:
        start = part_start(F.col("depth"), width)
        above = (named.where((F.col("depth") + 1) % (2 * width) == width)
                 .select("conv_id", (F.col("depth") + 1).alias("start"),
                         F.col("name").alias("above")))
        named = stored(
            named.withColumn("start", start).join(above, ["conv_id", "start"], "left")
            .select("conv_id", "depth", "chars", F.when(
                F.col("above").isNull(), F.col("name")).otherwise(
                F.md5(F.concat("above", F.lit("/"), "name"))).alias("name")), "names")
        width *= 2
    return named


def part_start(depth: Column, width: int) -> Column:
    """First depth of the part of ``width`` depths that holds ``depth``."""
    return depth - depth % width


def subtree_totals(nodes: DataFrame, named: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over each node's subtree, the node included."""
    deepest, width = nodes.agg(F.max("depth")).first()[0] or 0, 1
    totals = nodes.select("name", "conv_id", "depth", *values)
    while width <= deepest:
        tops = totals.where(F.col("depth") % (2 * width) == width).select(
            "conv_id", (F.col("depth") - width).alias("start"), *values)
        above = named.select("conv_id", part_start(F.col("depth"), width).alias("start"), "name")
        gains = (tops.join(above, ["conv_id", "start"]).groupBy("name")
                 .agg(*[F.sum(v).alias(f"{v}_below") for v in values]))
        totals = stored(
            totals.join(gains, "name", "left").select("name", "conv_id", "depth", *[
                (F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values]),
            "totals")
        width *= 2
    return totals.select("name", *values)


def id_digests(ends: DataFrame) -> DataFrame:
    """Per ``name``, the SHA-256 of its conversations' ids, ascending and joined by commas.

    Lists are joined in stretches of the id range; where a name has several, one pass over
    them in order feeds the digest, so no list is ever held whole.
    """
    stretches = stored(
        ends.groupBy("name", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("stretch"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
             .alias("ids")), "id-lists")
    counts = stretches.groupBy("name").agg(F.count("*").alias("stretches"))
    long = counts.where("stretches > 1").select("name")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, sha256()
        for batch in batches:
            done = []
            for own, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if own == name:
                    state.update(b",")
                elif name is not None:
                    done.append((name, state.hexdigest()))
                if own != name:
                    name, state = own, sha256()
                state.update(ids.encode())
            yield digests(done)
        if name is not None:
            yield digests([(name, state.hexdigest())])

    def digests(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"name": name, "ends_sha256": value} for name, value in rows],
            pa.schema([("name", pa.string()), ("ends_sha256", pa.string())]))

    whole = stretches.join(long, "name", "left_anti").select(
        "name", F.sha2("ids", 256).alias("ends_sha256"))
    several = (stretches.join(long, "name", "left_semi").repartition("name")
               .sortWithinPartitions("name", "stretch").select("name", "ids")
               .mapInArrow(digest, "name string, ends_sha256 string"))
    return whole.unionByName(several)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the tree over ``turns`` (conv_id, turn, role, text).

    ``conversations`` lists the ids to count, by default those in ``turns``; it may name
    conversations without turns.  A node is named by its smallest member ``conv_id`` and its
    ``depth``, its parent likewise.  ``saved_tokens`` are the characters, summed over the
    node's subtree, that need no second reading.  ``ends_sha256`` digests the ids of the
    conversations that end at the node.
    """
    members = (turns if conversations is None else conversations).select("conv_id").distinct()
    named = sequence_names(turns, members)
    before = Window.partitionBy("conv_id").orderBy("depth")
    paths = stored(named.withColumn("parent", F.lag("name").over(before))
                   .withColumn("is_end", F.lead("name").over(before).isNull()), "paths")
    nodes = stored(
        paths.groupBy("name", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            F.first("chars").alias("chars")), "nodes")
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    full = stored(nodes.join(children, "name", "left").select(
        "name", "parent", "depth", "conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), "tree")
    totals = subtree_totals(full, named, ["n_leaves", "saved_tokens"])
    ends = id_digests(paths.where("is_end").select("name", "conv_id"))
    parents = full.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (full.drop("n_leaves", "saved_tokens").join(totals, "name").join(ends, "name", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
