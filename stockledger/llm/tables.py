"""Reading inputs and running batch functions over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from stockledger.session import fresh_path

#: Up to so many ids are sent to the tasks that read the texts; their table takes some 60 MB.
IDS_TO_SEND = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_columns(df: DataFrame, function: Callable[..., dict], schema: str | StructType,
                ) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``, column by column.

    ``function`` takes the batch's columns as Python lists, in the order of
    ``df``, and returns a dict of equally long lists or arrays, one for each
    field of ``schema``.
    """
    if isinstance(schema, str):
        schema = _parse_datatype_string(schema)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield record_batch(function(*[c.to_pylist() for c in batch.columns]), arrow)

    return df.mapInArrow(run, schema)


def record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that later steps
    neither compute it again nor depend on the executors that made it."""
    path = fresh_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among the stored ``ids``.

    Unless there are more than :data:`IDS_TO_SEND` ids, the texts aren't shuffled for it and
    stay in their order.
    """
    few = ids.count() <= IDS_TO_SEND
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")


def size_in_bytes(df: DataFrame) -> int:
    """Bytes of the files behind ``df``, as the optimizer estimates them."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def utf8(column: str = "text"):
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)
