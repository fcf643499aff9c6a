"""Links documents whose sets of word shingles overlap in most of their members.

Two sets of similar size that reach the wanted similarity differ in few members, and the
number of these is bounded by the sizes.  The universe of shingles is partitioned by hash into
more segments than that bound can touch, so two linked sets agree in at least one segment:
they meet under a hash of their members in it.  Sizes are grouped into bands, each with its
own number of segments; a set that can have partners in the next band shows up there as well.

A segment can also be given its one-deletion neighbourhood: sets then meet if they differ
there by one member at most, so that it counts for two and the band needs one segment less.
That leaves longer segments, which fewer unrelated sets share, at the price of one more key
for each member.  ``allocate`` weighs the two for each band.

Documents with equal sets are merged first.  Where many sets meet, each is compared with one
of them at a time; sets that are linked by then need no comparison, and only those still
apart are compared with each other.  Bitmaps of 1024 bits rule out most pairs without their
texts; the others are verified on their whole sets.

Null texts and texts without words have an empty set and are linked with nothing.  Repeated
rows are linked with each other.  An empty table gives an empty result.  Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.llm.hashes import byte_kinds, hash_words, mix
from stockledger.llm.tables import map_columns, read_table, stored, utf8, with_ids
from stockledger.operators.graph import connected_components

BAND_GROWTH = 1.5
#: For the choice between more segments and deletions: how often a shingle of one document
#: also stands in an unrelated one, and what a comparison costs, in keys.
SHARED = 0.1
COMPARISON = 20
#: Turns in which the sets of a meeting place are compared with one of them.
TURNS = 3
#: With 64 bits each; unrelated sets of up to some 4,500 members are told apart by 16 words.
BITMAP_WORDS = 16


TEXT_END = b" \xff "  # a byte that no text holds
KINDS = byte_kinds(b" \t\n\v\f\r", b"\xff")


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` words."""
    joined = TEXT_END.join(text.encode("utf-8", "surrogatepass") for text in [*texts, ""])
    hashes = hash_words(joined.lower(), KINDS)[0]
    ends = np.flatnonzero(hashes == 0).tolist()
    return [shingle_set(hashes[start:end], size)
            for start, end in zip([0, *[end + 1 for end in ends]], ends, strict=False)]


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    count = max(1, len(words) - size + 1)
    hashes = words[:count]
    for shift in range(1, min(size, len(words))):
        hashes = mix(hashes, words[shift:shift + count])
    return np.unique(hashes)


def most_different(size: int, percent: int) -> int:
    """Most members by which a set of ``size`` and a linked one no larger can differ."""
    return 2 * size * (100 - percent) // (100 + percent)


def allocate(size: int, votes: int, sets: int) -> tuple[int, int]:
    """Segments for sets of about ``size`` members, and how many of them get deletions.

    Together they must give ``votes``: one for each segment, and one more for deletions.
    The choice is the one with the least keys and expected comparisons among ``sets``.
    """
    def cost(deletions: int) -> float:
        segments = votes - deletions
        keys = segments + deletions * size / segments
        return keys * (1 + COMPARISON * sets * SHARED ** (size / segments))

    deletions = min(range(votes // 2 + 1), key=cost)
    return votes - deletions, deletions


class Bands:
    """Size bands with their segments, for one similarity and corpus size."""

    def __init__(self, percent: int, sets: int):
        self.percent, self.sets = percent, sets
        self.growth = max(BAND_GROWTH, 100 / percent)
        self.starts = [1]
        self.plans: dict[int, tuple[int, int]] = {}

    def band_of(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(max(self.starts[-1] + 1,
                                   int(np.ceil(self.starts[-1] * self.growth))))
        return int(np.searchsorted(self.starts, size, side="right")) - 1

    def plan(self, band: int) -> tuple[int, int]:
        """Segments of a band, and how many of them get deletions."""
        if band not in self.plans:
            low, high = self.starts[band], self.starts[band + 1] - 1
            self.plans[band] = allocate(
                (low + high) // 2, most_different(high, self.percent) + 1, self.sets)
        return self.plans[band]

    def keys(self, members: np.ndarray) -> np.ndarray:
        """The keys under which a sorted set meets others, in its band and perhaps the next."""
        size, band = len(members), self.band_of(len(members))
        found = [self.band_keys(members, band)]
        if 100 * size >= self.percent * self.starts[band + 1]:
            self.band_of(self.starts[band + 1])
            found.append(self.band_keys(members, band + 1))
        return np.concatenate(found)

    def band_keys(self, members: np.ndarray, band: int) -> np.ndarray:
        segments, deletions = self.plan(band)
        edges = np.array([(i << 64) // segments for i in range(1, segments)], np.uint64)
        ends = np.concatenate([[0], np.searchsorted(members, edges), [len(members)]])
        values = mix(members, np.uint64(band))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        sums = sums[ends[1:]] - sums[ends[:-1]]
        places = np.arange(segments, dtype=np.uint64) + np.uint64(band << 32)
        keys = mix(sums, places)
        if deletions:
            # A sum without one of its terms is the key of the set without that member.
            own = np.repeat(np.arange(deletions), np.diff(ends[:deletions + 1]))
            keys = np.concatenate([keys, mix(sums[own] - values[:len(own)], places[own])])
        return keys


def describe(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per document the size of its set, a 128-bit name of the set, a bitmap and its keys.

    Bit i of the bitmap tells whether an odd number of members fall on it, so two bitmaps
    differ in no more bits than the sets in members.
    """
    bands, bits = Bands(percent, docs.count()), 64 * BITMAP_WORDS

    def compute(ids: list, texts: list[str]) -> dict:
        rows = []
        for members in shingle_sets(texts, shingle):
            if not len(members):
                rows.append((0, [0, 0], [0] * BITMAP_WORDS, []))
                continue
            places = members & np.uint64(bits - 1)
            odd = np.bincount(places, minlength=bits).astype(np.uint8) & 1
            name = [int(mix(members, np.uint64(i)).sum(dtype=np.uint64).view(np.int64))
                    for i in (1, 2)]
            rows.append((len(members), name, np.packbits(odd).view(np.int64).tolist(),
                         bands.keys(members).view(np.int64)))
        sizes, names, bitmaps, keys = zip(*rows, strict=True)
        return {"doc_id": ids, "n_shingles": sizes, "name": names, "bits": bitmaps, "keys": keys}

    return map_columns(docs.select("doc_id", utf8()), compute,
                       "doc_id long, n_shingles long, name array<long>, bits array<long>, "
                       "keys array<long>")


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets' sizes and bitmaps leave the wanted similarity possible."""
    differing = " + ".join(f"bit_count({a}.bits[{i}] ^ {b}.bits[{i}])"
                           for i in range(BITMAP_WORDS))
    sizes = f"({a}.n_shingles + {b}.n_shingles)"
    return F.expr(
        f"100 * least({a}.n_shingles, {b}.n_shingles) >= "
        f"{percent} * greatest({a}.n_shingles, {b}.n_shingles) "
        f"and {100 + percent} * ({differing}) <= {100 - percent} * {sizes}")


def verified(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole sets reach the similarity."""
    asked = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "asked")

    def members(ids: list, texts: list[str]) -> dict:
        sets = shingle_sets(texts, shingle)
        return {"doc_id": ids, "members": [own.tobytes() for own in sets]}

    sets = stored(map_columns(
        with_ids(docs.select("doc_id", utf8()), asked), members,
        "doc_id long, members binary"), "shingles").dropDuplicates(["doc_id"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["members_a"], batch["members_b"], strict=True):
                x, y = (np.frombuffer(part.as_buffer(), np.uint64) for part in (one, other))
                both = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(sets.toDF("b", "members_b"), "b").join(sets.toDF("a", "members_a"), "a")
            .select("a", "b", "members_a", "members_b").mapInArrow(check, "a long, b long"))


def links_between(sets: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``sets`` in reach of each other."""
    own = stored(sets.select("doc_id", F.struct("n_shingles", "bits").alias("own"))
                 .dropDuplicates(["doc_id"]), "bitmaps")
    keyed = sets.select("doc_id", F.explode("keys").alias("key"))
    # A set has one row here for each of its keys, so these rows hold ids alone, and a window
    # finds the keys that sets share with one shuffle of them.
    here = Window.partitionBy("key")
    members = stored(
        keyed.select("key", "doc_id", F.min("doc_id").over(here).alias("low"),
                     F.max("doc_id").over(here).alias("high")).where("low < high")
        .select("key", "doc_id", F.col("doc_id").alias("part")), "meetings")
    links = None
    for turn in range(TURNS + 1):
        if turn < TURNS:
            # The same few sets are chosen at first; later each meeting place has its own.
            drawn = F.xxhash64("doc_id", F.lit(turn), *(["key"] if turn else []))
            chosen = members.groupBy("key").agg(
                F.min(F.struct(drawn, "doc_id", "part")).alias("least")).select(
                "key", "least.doc_id", "least.part")
            pairs = meetings(members, chosen, F.col("x.part") != F.col("y.part"))
            pairs = (pairs.join(own.toDF("a", "x"), "a").join(own.toDF("b", "y"), "b")
                     .where(may_link("x", "y", percent)).select("a", "b"))
        else:
            members = members.join(own, "doc_id")
            pairs = meetings(members, members, (F.col("x.part") < F.col("y.part"))
                             & may_link("x.own", "y.own", percent))
        found = stored(verified(stored(pairs, "pairs"), docs, shingle, percent), "links")
        links = found if links is None else links.unionByName(found)
        if turn == TURNS:
            return links
        parts = connected_components(links, "a", "b").toDF("doc_id", "component")
        placed = members.join(parts, "doc_id", "left").select(
            "key", "doc_id", F.coalesce("component", "part").alias("part"))
        apart = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"))
        members = stored(placed.join(apart.where("low < high").select("key"), "key"), "apart")
        if members.isEmpty():
            return links


def meetings(one: DataFrame, other: DataFrame, condition: Column) -> DataFrame:
    """The distinct pairs (a, b) of sets x and y that share a key and meet the condition."""
    return (one.alias("x").join(other.alias("y"), (F.col("x.key") == F.col("y.key")) & condition)
            .select(F.least("x.doc_id", "y.doc_id").alias("a"),
                    F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def similar_groups(docs: DataFrame, shingle: int = 3, percent: int = 90) -> DataFrame:
    """Per document, the size of its set and the least ``doc_id`` reachable by links."""
    described = stored(describe(docs, shingle, percent), "sets")
    firsts = stored(described.where("n_shingles > 0").groupBy("name", "n_shingles")
                    .agg(F.min("doc_id").alias("first_id")), "distinct-sets")
    sets = described.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    links = links_between(sets, docs, shingle, percent)
    parts = connected_components(links, "a", "b").toDF("first_id", "component")
    named = firsts.join(parts, "first_id", "left").select(
        "name", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return described.join(named, ["name", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"))
