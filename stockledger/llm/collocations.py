"""Phrases whose words occur together more often than apart, by language.

Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line breaks; a phrase is a run of
two to four words within such a piece.  A phrase's score compares its count with those of its
two parts, at the cut that makes it look weakest.  A phrase that nearly always stands inside
one longer phrase is left out in favour of that one.

Phrases grow word by word.  The most frequent words are numbered by rank, which splits the
pairs of neighbours into square tiles: a well-filled tile is counted in a dense table, the
other pairs are sorted and counted as coordinates.  Frequent pairs are then ranked in their
turn and paired with the word behind them, and so on.  A phrase can only be frequent if its
first words and its last words are, so the others are passed over; a bit table of fixed size
tells which those are.  It may let rare phrases through, whose exact counts then drop them.

Null texts are empty and a null language counts as ``und``.  Repeated rows count each time.
An empty table gives an empty result.  Columns other than ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stockledger.llm.hashes import byte_kinds, hash_words, mix
from stockledger.llm.tables import read_table, stored, utf8

LONGEST = 4
RANKED = 8192
TILE = 1024
FILTER_BITS = 1 << 24
TEXT_AT_ONCE = 8 << 20
KINDS = byte_kinds(b" \t", b".,;:!?\n\v\f\r")
PAIR_COLUMNS = "lang string, prefix long, word long, n long"


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Lower-cased texts joined by language, in portions that fit in memory."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            held[lang].append(text.encode("utf-8", "surrogatepass").lower())
            size += len(text)
            if size >= TEXT_AT_ONCE:
                yield from ((lang, b"\n".join(texts)) for lang, texts in held.items())
                held.clear()
                size = 0
    yield from ((lang, b"\n".join(texts)) for lang, texts in held.items())


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by word, and by language under a null word."""
    for lang, text in by_language(batches):
        hashes, starts, ends = hash_words(text, KINDS)
        kept = hashes != 0
        hashes, places, counts = np.unique(hashes[kept], return_index=True, return_counts=True)
        spans = zip(starts[kept][places].tolist(), ends[kept][places].tolist(), strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(counts) + 1), pa.string()),
             pa.array([*[text[a:b] for a, b in spans], None], pa.binary()),
             pa.array(hashes.view(np.int64).tolist() + [None], pa.int64()),
             pa.array(np.append(counts, counts.sum()))], names=["lang", "word", "id", "n"])


# --- Frequent phrases, as the workers know them ------------------------------------------------

@dataclass
class Frequent:
    """Which phrases of one length may be frequent, and the ranks of the most frequent."""

    bits: np.ndarray
    ranked: dict[str, np.ndarray] = field(default_factory=dict)

    def has(self, ids: np.ndarray) -> np.ndarray:
        slots = ids & np.uint64(FILTER_BITS - 1)
        words = self.bits[(slots >> np.uint64(6)).astype(np.int64)]
        return (words >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)

    def ranks(self, lang: str, ids: np.ndarray) -> np.ndarray:
        """Each id's rank by frequency, or -1."""
        best = self.ranked.get(lang, np.zeros(0, np.uint64))
        if not len(best):
            return np.full(len(ids), -1)
        order = np.argsort(best)
        place = np.minimum(np.searchsorted(best, ids, sorter=order), len(best) - 1)
        return np.where(best[order[place]] == ids, order[place], -1)


def learn(phrases: DataFrame) -> Frequent:
    """Describe ``phrases`` (lang, id, n) by a bit table and :data:`RANKED` ranks."""
    slot = F.col("id").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    found = phrases.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits")).toArrow()
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    best = phrases.orderBy(F.desc("n"), "lang", "id").limit(RANKED).toArrow().to_pandas()
    return Frequent(bits, {lang: own["id"].to_numpy(np.int64).view(np.uint64)
                           for lang, own in best.groupby("lang", sort=False)})


# --- Counting pairs ------------------------------------------------------------------------------

def count_pairs(first: np.ndarray, second: np.ndarray, ranks: tuple[np.ndarray, np.ndarray],
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs (first, second) with their counts."""
    a, b = ranks
    known = (a >= 0) & (b >= 0)
    across = RANKED // TILE
    tiles = np.where(known, a // TILE * across + b // TILE, across * across).astype(np.uint16)
    order = np.argsort(tiles, kind="stable")
    ends = np.cumsum(np.bincount(tiles, minlength=across * across + 1))
    found, sparse = [], [order[ends[-2]:]]
    for tile, (start, end) in enumerate(zip([0, *ends[:-2]], ends[:-1], strict=True)):
        own = order[start:end]
        if len(own) < TILE * TILE // 32:
            sparse.append(own)
            continue
        cells = a[own] % TILE * TILE + b[own] % TILE
        counts = np.bincount(cells, minlength=TILE * TILE)
        example = np.zeros(TILE * TILE, np.int64)
        example[cells] = own
        filled = np.flatnonzero(counts)
        found.append((example[filled], counts[filled]))
    own = np.concatenate(sparse)
    _, places, counts = np.unique(mix(first[own], second[own]), return_index=True,
                                  return_counts=True)
    found.append((own[places], counts))
    places, counts = (np.concatenate(part) for part in zip(*found, strict=True))
    return first[places], second[places], counts


def phrase_ids(words: np.ndarray, known: list[Frequent]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the longest phrases known to be frequent, by their first word, and which of
    them may be continued by the word behind."""
    ids = words
    for length, frequent in enumerate(known[1:], start=1):
        both = (ids[:-1] != 0) & (ids[1:] != 0)
        longer = mix(ids[:-1], words[length:])
        ids = np.where(both & frequent.has(longer), longer, np.uint64(0))
    return ids[:-1], (ids[:-1] != 0) & (ids[1:] != 0)


def count_longer(batches: Iterator[pa.RecordBatch], known: Callable[[], list[Frequent]],
                 ) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases one word longer than those in ``known``."""
    frequent = known()
    for lang, text in by_language(batches):
        ids = hash_words(text, KINDS)[0]
        ids[~frequent[0].has(ids)] = 0
        if len(ids) <= len(frequent):
            continue
        first, open_ = phrase_ids(ids, frequent)
        first, second = first[open_], ids[len(frequent):][open_]
        ranks = frequent[-1].ranks(lang, first), frequent[0].ranks(lang, second)
        prefix, word, counts = count_pairs(first, second, ranks)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(counts), pa.string()), pa.array(prefix.view(np.int64)),
             pa.array(word.view(np.int64)), pa.array(counts)],
            names=["lang", "prefix", "word", "n"])


@F.pandas_udf(LongType())
def longer_id(prefix: pd.Series, word: pd.Series) -> pd.Series:
    return pd.Series(mix(prefix.to_numpy(np.int64).view(np.uint64),
                         word.to_numpy(np.int64).view(np.uint64)).view(np.int64))


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = LONGEST,
                     ) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more (``lang``,
    ``phrase``, ``length``, ``n``), and the number of words by ``lang``."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8())
    counted = stored(
        texts.mapInArrow(count_words, "lang string, word binary, id long, n long")
        .groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))
        .where(F.col("word").isNull() | (F.col("n") >= least)), "words")
    totals = counted.where(F.col("word").isNull()).select("lang", F.col("n").alias("total"))
    words = stored(counted.where(F.col("word").isNotNull()).select(
        "lang", "id", F.col("word").cast("string").alias("phrase"), "n"),
        "frequent-words")
    levels, known = [words], [learn(words)]
    for _ in range(1, longest):
        table = spark.sparkContext.broadcast(known)  # of fixed size, whatever the input
        pairs = (texts.mapInArrow(partial(count_longer, known=partial(getattr, table, "value")),
                                  PAIR_COLUMNS)
                 .groupBy("lang", "prefix", "word").agg(F.sum("n").alias("n"))
                 .where(F.col("n") >= least))
        before = levels[-1].select("lang", F.col("id").alias("prefix"),
                                   F.col("phrase").alias("start"))
        last = words.select("lang", F.col("id").alias("word"), F.col("phrase").alias("end"))
        longer = stored(
            pairs.join(before, ["lang", "prefix"]).join(last, ["lang", "word"])
            .select("lang", longer_id("prefix", "word").alias("id"),
                    F.concat_ws(" ", "start", "end").alias("phrase"), "n"), "phrases")
        levels.append(longer)
        known = [*known, learn(longer)]
    every = [level.select("lang", "phrase", F.lit(i).alias("length"), "n")
             for i, level in enumerate(levels, start=1)]
    return reduce(DataFrame.unionByName, every), totals


def inner_phrases(phrase: str):
    """The shorter phrases of two words and more inside ``phrase``, as an array."""
    words = F.split(phrase, " ")
    size = F.size(words)
    return F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1),
                              lambda at: F.array_join(F.slice(words, at, n), " "))))


def collocations(docs: DataFrame, least: int = 30, inside_percent: int = 80, best: int = 2000,
                 ) -> DataFrame:
    """Each language's ``best`` phrases of two to four words by score.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, and ``n`` all
    words of the language; ``score`` is two million times ``a / (l + r)``, rounded down.
    """
    phrases, totals = frequent_phrases(docs, least)
    counts = phrases.select("lang", "phrase", "n")
    long = phrases.where("length > 1")
    cuts = long.select(
        "lang", "phrase", F.col("n").alias("a"), F.posexplode(F.expr(
            "transform(sequence(1, length - 1), k -> struct("
            "array_join(slice(split(phrase, ' '), 1, k), ' ') as first, "
            "array_join(slice(split(phrase, ' '), k + 1, length - k), ' ') as rest))"))
        .alias("k", "cut")).select("lang", "phrase", "a", "k", "cut.first", "cut.rest")
    scored = (cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"])
              .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
              .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")))
    weakest = (scored.groupBy("lang", "phrase")
               .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
               .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score"))
    inside = (long.where("length > 2")
              .select("lang", F.explode(inner_phrases("phrase")).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(inside, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
            .withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= best)
            .join(totals.withColumnRenamed("total", "n"), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
