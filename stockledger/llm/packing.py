"""Packs tokenized documents into training sequences of a fixed length.

Harmonic packing: a piece longer than ``1/(k+1)`` of a sequence and at most ``1/k`` of it
belongs to class k, and a sequence of class k takes exactly k pieces.  Documents are first
cut into whole sequences, then halves, quarters, eighths and sixteenths, which fill theirs
without a gap; only the rest, under a sixteenth, leaves some padding.  Every worker packs
its own documents, so nothing is shuffled and no worker waits for another.  The few
sequences that are still open when a worker's documents end are packed anew, largest
piece first.

A null text counts as empty; an empty document is its end id alone.  Repeated rows are
packed once each.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.tables import read_table, record_batch, utf8
from stockledger.llm.token_ids import text_encoder, vocabulary_path

FRACTIONS = (1, 2, 4, 8, 16)
ID_BYTES = 4
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def cut(length: int, capacity: int) -> list[int]:
    """Lengths of the pieces that a document of ``length`` ids is cut into."""
    pieces = []
    for fraction in FRACTIONS:
        size = capacity // fraction
        if size:
            count, length = divmod(length, size)
            pieces += [size] * count
    return pieces + [length] * bool(length)


class HarmonicPacker:
    """Fills sequences numbered from ``first_sequence``; pieces come out as they close."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.sequence, offset))
            offset += piece[2]
        self.sequence += 1

    def add(self, doc_id: int, ids: bytes) -> None:
        total, start = len(ids) // ID_BYTES, 0
        for length in cut(total, self.capacity):
            content = ids[ID_BYTES * start:ID_BYTES * (start + length)]
            pieces = self.open[self.capacity // length]
            pieces.append((doc_id, start, length, content, total))
            start += length
            if len(pieces) == self.capacity // length:
                self.close(pieces)
                pieces.clear()

    def finish(self) -> None:
        """Pack what the open sequences hold into the first one with room, largest first."""
        rest = sorted((p for pieces in self.open.values() for p in pieces), key=lambda p: -p[2])
        bins: list[list] = []
        for piece in rest:
            room = next((b for b in bins if b[0] >= piece[2]), None)
            if room is None:
                bins.append(room := [self.capacity, []])
            room[0] -= piece[2]
            room[1].append(piece)
        for _, pieces in bins:
            self.close(pieces)
        self.open.clear()

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [()] * len(PIECES)
        batch = record_batch(dict(zip(PIECES.names, columns, strict=True)), PIECES)
        self.rows = []
        return batch


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 0,
                   ) -> DataFrame:
    """One row per piece: its document, place there, ids, and place in its sequence.

    ``ids`` holds little-endian 32-bit integers.  ``end_id`` follows each document.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                packer.add(doc_id, encoder.encode(text) + end)
                if len(packer.rows) >= 5000:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", utf8()).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")


def join_sequences(pieces: DataFrame) -> DataFrame:
    """Each sequence's ids in one value, without padding."""
    return (pieces.groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
            .select("sequence_id",
                    F.expr("aggregate(pieces, X'', (all, p) -> concat(all, p.ids))").alias("ids")))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"),
                            vocabulary_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
