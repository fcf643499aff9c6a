"""Removes passages that a corpus already holds earlier.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a document
with a smaller id, or before it in the same one.  Strings never cross documents and are judged
on the input.

What matters of the suffix order is which suffixes tie over their first ``LENGTH`` bytes and
which of those comes first.  The text lies in blocks, in document order, and never moves.  Each
round every block sends sorted keys, a bucket holds one range of the keys of all blocks, and
one bucket is sorted at a time; one bit per key goes back:

1. Cover samples: places whose number modulo ``PERIOD`` lies in a difference cover.  Any two
   equal strings hold a pair of samples at equal distance from their starts, so suffixes without
   a repeated sample near their start tie with none, and drop out.
2. Chunks: stretches between places that their own bytes mark.  A chunk that stands earlier,
   with what its suffixes reach beyond it, settles all its suffixes at once.
3. The suffixes that are left, by a key of their first ``LENGTH`` bytes.

Keys have 64 bits, so about n**2 / 2**65 of n suffixes in the last round tie wrongly.  A block
sends a key once however often it holds it, so a passage that fills a third of the corpus loads
no bucket more than others.  Blocks and buckets hold about ``block_bytes`` of text; raise it with the
executors' memory on very large inputs, for a round has a message for every block and bucket.

Null texts count as empty.  Of repeated rows all but the first go, where long enough.  An empty
table gives an empty result.  Other columns may have any names.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stockledger.llm.tables import read_table, stored
from stockledger.session import fresh_path

LENGTH = 100
PERIOD = 57
# Every distance modulo 57 is a difference of two of these numbers.
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
SAMPLE = LENGTH - PERIOD + 1
SAMPLE_BITS = 40
CHUNK_BITS = 8
LONGEST_CHUNK = 4096
BLOCK_BYTES = 4 << 20
KEYS_AT_ONCE = 1 << 15  # their working arrays fit a core's cache
ROUNDS = 3


# --- One block -----------------------------------------------------------------------------

def keys_at(text: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key of the ``length`` bytes (8 or more) from each of ``places``."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    every = np.full(len(places), length, np.uint64)
    for first in range(0, len(places), KEYS_AT_ONCE):
        keys, own = every[first:first + KEYS_AT_ONCE], places[first:first + KEYS_AT_ONCE]
        for step in [*range(0, length - 8, 8), length - 8]:
            keys ^= words[own + step]
            keys *= np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        keys *= np.uint64(0xBF58476D1CE4E5B9)
        keys ^= keys >> np.uint64(32)
    return every


class Block:
    """The texts of consecutive documents, and what is known of their suffixes."""

    def __init__(self, text: bytes, sizes: np.ndarray):
        self.text = np.frombuffer(text + bytes(8), np.uint8)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        n = len(text)
        self.repeated = np.zeros(n, bool)  # by first byte of the suffix
        self.open = np.zeros(n, bool)      # suffixes that are not settled

    def places_with(self, length: int) -> np.ndarray:
        """Which places have ``length`` bytes of their document before them."""
        inside = np.zeros(len(self.text) - 8, bool)
        for start, end in zip(self.starts.tolist(), self.ends.tolist(), strict=True):
            inside[start:max(start, end - length + 1)] = True
        return inside

    def items(self, turn: int) -> tuple[np.ndarray, np.ndarray]:
        """Places (or chunk numbers) and keys that this round asks about."""
        if turn == 0:
            sampled = np.isin(np.arange(PERIOD), COVER)
            inside = self.places_with(SAMPLE)
            sampled = np.resize(sampled, len(inside))
            places = np.flatnonzero(inside & sampled)
            keys = keys_at(self.text, places, SAMPLE)
            return places, keys >> np.uint64(64 - SAMPLE_BITS) << np.uint64(64 - SAMPLE_BITS)
        if turn == 1:
            self.chunks = self.find_chunks()
            data = memoryview(self.text)
            digests = [xxhash.xxh3_64_intdigest(data[a:b + LENGTH - 1])
                       for a, b in self.chunks.tolist()]
            return np.arange(len(digests)), np.array(digests, np.uint64)
        places = np.flatnonzero(self.open)
        return places, keys_at(self.text, places, LENGTH)

    def find_chunks(self) -> np.ndarray:
        """Start and end of the stretches of open suffixes between two marked places."""
        places = np.flatnonzero(self.open)
        marks = places[keys_at(self.text, places, 16) >> np.uint64(64 - CHUNK_BITS) == 0]
        if len(marks) < 2:
            return np.zeros((0, 2), np.int64)
        order = np.cumsum(self.open, dtype=np.int32)
        starts, ends = marks[:-1], marks[1:]
        whole = (order[ends] - order[starts] == ends - starts) & (ends - starts <= LONGEST_CHUNK)
        same = (np.searchsorted(self.ends, starts, "right")
                == np.searchsorted(self.ends, ends, "right"))
        return np.stack([starts, ends], axis=1)[whole & same]

    def settle(self, turn: int, items: np.ndarray, found: np.ndarray) -> None:
        """Take in which items were found (elsewhere in round 0, earlier in the others)."""
        hits = items[found]
        if turn == 0:
            own = self.starts[np.searchsorted(self.ends, hits, "right")]
            change = np.zeros(len(self.open) + 1, np.int32)
            change[hits + 1] -= 1
            np.add.at(change, np.maximum(hits - PERIOD + 1, own), 1)
            covered = np.cumsum(change[:-1], dtype=np.int32) > 0
            self.open = covered & self.places_with(LENGTH)
        elif turn == 1:
            for start, end in self.chunks[hits].tolist():
                self.repeated[start:end] = True
                self.open[start:end] = False
        else:
            self.repeated[hits] = True

    def spans(self) -> list[list[tuple[int, int]]]:
        """Per document the maximal runs of bytes to remove, from the document's start."""
        first = np.flatnonzero(np.diff(self.repeated.view(np.int8), prepend=0, append=0))
        runs: list[list[tuple[int, int]]] = [[] for _ in self.ends]
        owners = np.searchsorted(self.ends, first[::2], "right")
        for owner, start, last in zip(owners.tolist(), first[::2].tolist(),
                                      first[1::2].tolist(), strict=True):
            # A run of suffixes can pass the end of a document only if the next one starts
            # with a repeated suffix, and no suffix starts in the last bytes of a document.
            base = int(self.starts[owner])
            start, end = start - base, last - base + LENGTH - 1
            own = runs[owner]
            if own and start <= own[-1][1]:
                own[-1] = (own[-1][0], end)
            else:
                own.append((start, end))
        return runs


def replay(text: bytes, sizes: np.ndarray, answers: list[dict],
           ) -> tuple[Block, np.ndarray | None]:
    """A block with the rounds so far taken in, and the sorted keys of the next one.

    A key's first place in the block takes the bucket's answer; its later places were found
    without asking.
    """
    block = Block(text, sizes)
    done = max((a["turn"] for a in answers), default=-1) + 1
    for turn in range(ROUNDS):
        items, keys = block.items(turn)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        if turn == done:
            return block, keys[first]
        bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"])
                for a in sorted(answers, key=lambda a: a["bucket"]) if a["turn"] == turn]
        found = np.ones(len(keys), bool)
        if len(keys):
            found[order[first]] = np.concatenate(bits).astype(bool)
            if turn == 0:  # any second place counts, also for the first one
                again = np.flatnonzero(~first)
                found[order[again - 1]] = True
        block.settle(turn, items, found)
    return block, None


# --- Rounds --------------------------------------------------------------------------------

def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte, compressed."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    planes = steps.view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack_keys(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()
    return np.cumsum(steps, dtype=np.uint64)


def ask(batches: Iterator[pa.RecordBatch], turn: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The keys of each block, cut into the buckets' ranges."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py()
                   for name in ("block", "first_id", "text", "sizes", "answers")}
            keys = replay(row["text"], np.array(row["sizes"], np.int64), row["answers"])[1]
            parts = np.split(keys, np.searchsorted(keys, edges))
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(range(buckets), pa.int32()),
                "block": pa.array([row["block"]] * buckets, pa.int64()),
                "first_id": pa.array([row["first_id"]] * buckets, pa.int64()),
                "turn": pa.array([turn] * buckets, pa.int32()),
                "keys": pa.array(map(pack_keys, parts), pa.binary())})


def answer(rows: pd.DataFrame) -> pd.DataFrame:
    """One bit for each key that a block sent to this bucket: does another block hold it
    (round 0), or an earlier one (the other rounds)?"""
    rows = rows.sort_values(["first_id", "block"], ignore_index=True)
    parts = [unpack_keys(data) for data in rows["keys"]]
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    if rows["turn"][0] == 0:
        found[order[:-1][same]] = True
    ends = np.cumsum([len(p) for p in parts])
    bits = [np.packbits(part).tobytes() for part in np.split(found, ends[:-1])]
    return rows[["block", "turn", "bucket"]].assign(n=[len(p) for p in parts], bits=bits)


def to_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Join consecutive texts into blocks that keep the rows' other columns beside them."""
    held: list[tuple] = []
    count = size = 0

    def block() -> pa.RecordBatch:
        nonlocal count
        texts = [text for part, _ in held for text in part]
        rows = pa.concat_arrays([row for _, row in held])
        count += 1
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 32) + count], pa.int64()),
            rows.field("doc_id")[:1].cast(pa.int64()),
            pa.array([b"".join(texts)], pa.binary()),
            pa.array([list(map(len, texts))], pa.list_(pa.int64())),
            pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
        ], names=["block", "first_id", "text", "sizes", "rows"])

    for batch in batches:
        texts = batch.column("text").to_pylist()
        start = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= block_bytes or i == len(texts) - 1:
                held.append((texts[start:i + 1], batch.column("row")[start:i + 1]))
                start = i + 1
            if size >= block_bytes:
                yield block()
                held, size = [], 0
    if held:
        yield block()


class BlockTable:
    """Blocks of a corpus in a table bucketed by block, so that answers come to them."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self.block_bytes = block_bytes
        self.spark = docs.sparkSession
        self.name = f"text_blocks_{uuid.uuid4().hex[:12]}"
        others = [c for c in docs.columns if c != "text"]
        rows = docs.select(F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
                           F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
        self.row_type = rows.schema["row"].dataType
        self.blocks = self.write(rows, self.name)
        if self.out_of_order():
            self.drop()
            self.name += "_sorted"
            self.blocks = self.write(rows.repartitionByRange(F.col("row.doc_id")), self.name)

    def write(self, rows: DataFrame, name: str) -> DataFrame:
        schema = (f"block long, first_id long, text binary, sizes array<long>, "
                  f"rows array<{self.row_type.simpleString()}>")
        count = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (rows.sortWithinPartitions("row.doc_id")
         .mapInArrow(partial(to_blocks, block_bytes=self.block_bytes), schema)
         .write.bucketBy(count, "block").option("compression", "zstd")
         .option("path", fresh_path(self.spark, name)).saveAsTable(name))
        return self.spark.table(name)

    def out_of_order(self) -> bool:
        """Whether the documents of two blocks interleave, as the input lay."""
        ids = F.transform("rows", lambda r: r["doc_id"])
        ranges = self.blocks.select("block", "first_id", F.array_max(ids).alias("last_id"))
        before = F.lag("last_id").over(Window.orderBy("first_id", "block"))
        return not ranges.select("first_id", before.alias("before")).where(
            "first_id < before").isEmpty()

    def drop(self) -> None:
        """Forget the table's name; its files stay in the work folder."""
        self.spark.sql(f"DROP TABLE {self.name}")

    def with_answers(self, answers: DataFrame | None) -> DataFrame:
        kind = "array<struct<turn: int, bucket: int, n: long, bits: binary>>"
        if answers is None:
            return self.blocks.withColumn("answers", F.expr(f"cast(array() as {kind})"))
        own = answers.groupBy("block").agg(
            F.collect_list(F.struct("turn", "bucket", "n", "bits")).alias("answers"))
        return self.blocks.join(own.hint("shuffle_hash"), "block")


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES, as_text: bool = False,
                   ) -> DataFrame:
    """``docs`` with ``text`` as the remaining bytes (or, ``as_text``, the characters of which
    all bytes remain), and ``removed``, the spans (start, end)
    of bytes that went, with the text's former length in ``bytes_before``."""
    table = BlockTable(docs, block_bytes)
    total = table.blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"),
                                                  lambda a, x: a + x))).first()[0] or 0
    buckets = max(4, math.ceil(total / block_bytes))
    answers = None
    for turn in range(ROUNDS):
        asked = table.with_answers(answers).select(
            "block", "first_id", "text", "sizes", "answers").mapInArrow(
            partial(ask, turn=turn, buckets=buckets),
            "bucket int, block long, first_id long, turn int, keys binary")
        new = stored(asked.groupBy("bucket").applyInPandas(
            answer, "block long, turn int, bucket int, n long, bits binary"), "answers")
        answers = new if answers is None else answers.unionByName(new)
    row_type = to_arrow_schema(table.blocks.schema).field("rows").type.value_type

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, sizes, known = (batch.column(name)[i].as_py()
                                      for name in ("text", "sizes", "answers"))
                block = replay(text, np.array(sizes, np.int64), known)[0]
                kept, removed = [], block.spans()
                for start, size, spans in zip(block.starts.tolist(), sizes, removed, strict=True):
                    own = text[start:start + size]
                    edges = [0, *[edge for span in spans for edge in span], size]
                    kept.append(b"".join(own[a:b] for a, b in zip(edges[::2], edges[1::2],
                                                                  strict=True)))
                if as_text:
                    kept = [own.decode("utf-8", "ignore") for own in kept]
                yield pa.RecordBatch.from_arrays([
                    batch.column("rows")[i].values.cast(row_type),
                    pa.array(kept, pa.string() if as_text else pa.binary()),
                    pa.array([[{"start": a, "end": b} for a, b in spans] for spans in removed],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(sizes, pa.int64())], names=["row", "text", "removed", "bytes_before"])

    return table.with_answers(answers).select("text", "sizes", "answers", "rows").mapInArrow(
        cut, f"row {table.row_type.simpleString()}, text {'string' if as_text else 'binary'}, "
             "removed array<struct<start: long, end: long>>, bytes_before long")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, columns as before; characters that a cut splits
    go as a whole."""
    cut = remove_repeats(docs, as_text=True)
    return cut.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`")
                        for c in docs.columns])


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and spans removed from every document, and a digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = F.transform("removed", lambda s: s["end"] - s["start"])
    return remove_repeats(docs).select(
        "row.doc_id", F.col("bytes_before").alias("n_bytes"),
        F.aggregate(spans, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"))
