"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

A fingerprint summarizes the hashes of a text's word shingles in 64 bits; documents
whose fingerprints differ in few bits are linked, and links of any length make a group.

Equal fingerprints are merged first.  The others meet where they agree on a set of bits:
fingerprints within the distance agree on some of the blocks the bits are cut into.
Within such a meeting place, fingerprints stand in Gray order, so that neighbours share
most bits; a tree over that order keeps in each node the bits that all its members
share, and a search adds up the differences on the way down and drops a whole node once
they exceed the distance.

Null and empty texts have fingerprint zero and are linked like any other.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.tables import map_columns, read_table, stored, utf8, with_ids
from stockledger.operators.graph import connected_components

SEED = 42
FAN_OUT = 8
PAIRS_AT_ONCE = 500_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """Bit i is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist(), strict=True)
    hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > last
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each document."""

    def compute(ids: list, texts: list[str]) -> dict:
        return {"doc_id": ids, "fingerprint": [signed(fingerprint(t, shingle)) for t in texts]}

    return map_columns(docs.select("doc_id", utf8()), compute, "doc_id long, fingerprint long")


def blocks(bits: list[int], count: int) -> list[int]:
    """Masks that cut the bit positions ``bits`` into ``count`` runs of about equal length."""
    return [sum(1 << int(b) for b in run) for run in np.array_split(bits, count)]


def meeting_masks(distance: int) -> list[int]:
    """Masks of which one holds only equal bits for any two fingerprints in reach."""
    return [a | b for a, b in combinations(blocks(list(range(64)), distance + 2), 2)]


def narrower(mask: int, distance: int) -> list[int]:
    """``mask`` with one of ``distance + 1`` blocks of the other bits added to each."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | more for more in blocks(free, distance + 1)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the sequence where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def tree_levels(codes: np.ndarray, groups: np.ndarray) -> list[tuple]:
    """The index over ``codes``, from the leaves up to one node for each group.

    ``groups`` numbers the group of each code, in order.  A level holds for each node
    the start of its children, their count, the bits its members share, and their values.
    """
    shared, values = np.full(len(codes), ~np.uint64(0)), codes
    levels = [(np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64), shared, values)]
    while len(groups) > len(np.unique(groups)):
        place = np.arange(len(groups)) - np.searchsorted(groups, groups)
        starts = np.flatnonzero(place % FAN_OUT == 0)
        every = np.bitwise_and.reduceat(values & shared, starts)
        any_one = np.bitwise_or.reduceat(values & shared, starts)
        shared = np.bitwise_and.reduceat(shared, starts) & ~(every ^ any_one)
        values, groups = every & shared, groups[starts]
        levels.append((starts, np.diff(np.append(starts, len(place))), shared, values))
    return levels


def close_pairs(codes: np.ndarray, groups: np.ndarray, distance: int,
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) of codes of one group that differ in at most ``distance`` bits."""
    levels = tree_levels(codes, groups)
    sizes = np.bincount(groups)[groups]
    first = 0
    work = np.cumsum(sizes)
    while first < len(codes):
        done = work[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(work, done + PAIRS_AT_ONCE, side="right")))
        query = np.arange(first, end)
        node, seen = groups[query], np.zeros(len(query), np.uint64)
        spent = np.zeros(len(query), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            starts, counts, shared, values = levels[depth]
            new = shared[node] & ~seen
            spent = spent + np.bitwise_count((codes[query] ^ values[node]) & new)
            near = spent <= distance
            query, node, seen, spent = query[near], node[near], shared[node][near], spent[near]
            if depth:
                n = counts[node]
                below = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                query, seen, spent = (np.repeat(x, n) for x in (query, seen, spent))
                node = np.repeat(starts[node], n) + below
        later = node > query
        yield query[later], node[later]
        first = end


def forest(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` items, the least item it is connected to by ``pairs``."""
    root = np.arange(count)
    for a, b in pairs:
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            open_ = low < high
            if not open_.any():
                break
            np.minimum.at(root, high[open_], low[open_])
            while (root[root] != root).any():
                root = root[root]
            a, b = a[open_], b[open_]
    return root


def links_within(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links that join what is near within each meeting place of one partition."""
    rows = pd.concat([pd.DataFrame({"place": [], "code": []}, dtype="int64"), *batches])
    codes, places = rows["code"].to_numpy().view(np.uint64), rows["place"].to_numpy()
    order = np.lexsort((gray_rank(codes), places))
    codes, places = codes[order], places[order]
    alone = np.ones(len(codes), bool)
    same = places[1:] == places[:-1]
    alone[1:] &= ~same
    alone[:-1] &= ~same
    codes, places = codes[~alone], places[~alone]
    if len(codes):
        groups = np.cumsum(np.append(0, places[1:] != places[:-1]))
        root = forest(len(codes), close_pairs(codes, groups, distance))
        moved = root != np.arange(len(codes))
        yield pd.DataFrame({"a": codes[root[moved]].view(np.int64),
                            "b": codes[moved].view(np.int64)})


def near_links(codes: DataFrame, distance: int, most_together: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct ``code`` values in reach.

    Where more than ``most_together`` codes meet, they meet again on more equal bits, so
    that no task holds a group of unbounded size.
    """
    def meet(df: DataFrame, masks: Column) -> DataFrame:
        return df.select("code", F.explode(masks).alias("mask")).select(
            "code", "mask", F.xxhash64("mask", F.col("code").bitwiseAND(F.col("mask")))
            .alias("place"))

    def literals(masks: list[int]) -> Column:
        return F.array(*[F.lit(signed(mask)) for mask in masks])

    masks, links = meeting_masks(distance), None
    met = meet(codes, literals(masks))
    while True:
        crowded = met.groupBy("place").count().where(F.col("count") > most_together)
        crowded = stored(crowded.select("place"), "crowded")
        full = not crowded.isEmpty()
        here = met.join(crowded, "place", "left_anti") if full else met
        partitions = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        found = (here.select("place", "code").repartition(partitions, "place")
                 .mapInPandas(partial(links_within, distance=distance), "a long, b long"))
        links = found if links is None else links.unionByName(found)
        if not full:
            return links
        again = met.join(crowded, "place", "left_semi")
        finer = {mask: narrower(mask, distance) for mask in masks}
        choices = F.create_map(*[part for mask, more in finer.items()
                                 for part in (F.lit(signed(mask)), literals(more))])
        met = stored(meet(again, choices[F.col("mask")]), "meeting")
        masks = sorted({m for more in finer.values() for m in more})


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Per document, its fingerprint and the least ``doc_id`` of its group."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    codes = stored(prints.groupBy(F.col("fingerprint").alias("code"))
                   .agg(F.min("doc_id").alias("least_id")), "codes")
    links = near_links(codes.select("code"), distance)
    parts = connected_components(links, "a", "b")
    placed = codes.join(parts.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "least_id", F.coalesce("component", "code").alias("component"))
    groups = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = placed.join(groups, "component").select(
        F.col("code").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The document with the least ``doc_id`` of each near-duplicate group; of rows that
    repeat its ``doc_id``, one."""
    groups = near_duplicate_groups(docs, shingle, distance)
    firsts = stored(groups.where(F.col("doc_id") == F.col("component_id"))
                    .groupBy("doc_id").agg(F.count("*").alias("rows")), "firsts")
    kept = with_ids(docs, firsts.select("doc_id"))
    repeated = firsts.where(F.col("rows") > 1).select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def simhash_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, in 16 hex digits, and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
