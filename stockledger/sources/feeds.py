"""Readers for the inventory feeds and tables.

Feeds are always read under their declared schema, so a source that drifts is
caught at the scan and only the declared columns are read (Parquet column
pruning).  Table names map onto ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockledger import schemas

INVENTORY_TABLES = ["header_feed", "txn_feed", "txn_feed_v2", "stock_header", "stock_txn",
                    "item_feed"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table as written, with the schema recorded in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_source(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Read any file source (Parquet, CSV, JSON, ORC ...) under an explicit schema.

    The schema is never inferred; ``options`` go to the reader (for example
    ``{"header": "true"}`` for CSV).
    """
    return spark.read.format(fmt).options(**(options or {})).schema(schema).load(path)


def source_headers(spark: SparkSession, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Header source records under the 8-column source schema."""
    return read_source(spark, path, schemas.SOURCE_HEADER, fmt, options)


def source_transactions(spark: SparkSession, path: str, fmt: str = "parquet",
                        options: dict[str, str] | None = None) -> DataFrame:
    """Transaction source records under the 11-column source schema."""
    return read_source(spark, path, schemas.SOURCE_TRANSACTION, fmt, options)


def header_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.HEADER_FEED)


def txn_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.TXN_FEED)


def txn_feed_v2(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.TXN_FEED_V2)


def item_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.ITEM_FEED)
