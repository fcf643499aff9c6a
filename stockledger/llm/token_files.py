"""Token ids in Parquet files made for selective reads.

Rows stand in ascending ``doc_id`` order within and across files.  Ids are a list column
with dictionary encoding; the other columns are delta-encoded integers.  Row groups and
pages are small enough that their statistics and page indexes let a reader fetch a few
documents, or the lengths alone, without the rest.

Null texts count as empty: such a document has its end id alone.  Repeated rows are
written once each.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.llm.tables import read_table, utf8
from stockledger.llm.token_ids import text_encoder, vocabulary_path
from stockledger.session import fresh_path

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
}
COLUMNS = "doc_id long, file_no int, file_start long, n_tokens long, tokens array<int>"
BATCH_IDS = 4_000_000


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path``.

    ``file_start`` counts the ids before a document within its file, and ``file_no``
    numbers the files in ``doc_id`` order.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = text_encoder(vocabulary), 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            ids, files, encoded = zip(*rows, strict=True)
            counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
            offsets = np.append(0, np.cumsum(counts))
            values = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(files, pa.int32()),
                 pa.array(start + offsets[:-1]), pa.array(counts), lists],
                names=["doc_id", "file_no", "file_start", "n_tokens", "tokens"])

        for batch in batches:
            rows, held = [], 0
            for doc_id, text, file_no in zip(*[c.to_pylist() for c in batch.columns],
                                             strict=True):
                rows.append((doc_id, file_no, encoder.encode(text) + end))
                held += len(rows[-1][2]) // 4
                if held >= BATCH_IDS:
                    yield batch_of(rows)
                    start, rows, held = start + held, [], 0
            if rows:
                yield batch_of(rows)
                start += held

    (docs.select("doc_id", utf8())
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("file_no", F.spark_partition_id())
     .mapInArrow(encode, COLUMNS)
     .write.options(**FILE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents' ids, each with ``start``, the ids of all documents before it.

    ``start`` comes from the lengths alone; a reader that doesn't select ``tokens``
    doesn't read them.
    """
    files = spark.read.schema(COLUMNS).parquet(path)
    totals = files.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "file_no", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_offset"))
    return (files.join(F.broadcast(offsets), "file_no")  # one row for each file
            .select("doc_id", (F.col("file_offset") + F.col("file_start")).alias("start"),
                    "n_tokens", "tokens"))


def list_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, over the ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            values = memoryview(lists.values.to_numpy().astype("<u4").tobytes())
            ends = (4 * lists.offsets.to_numpy().astype(np.int64)).tolist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files and read their digest back."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path,
                      vocabulary_path("word_bpe_49k.json"))
    return list_checksums(read_token_files(spark, path))
