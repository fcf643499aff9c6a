"""Snapshots, restores, compaction and partitioned exports of tables.

A snapshot folder holds the rows as Parquet under ``data/`` and the exact
schema (names, order, types, nullability) as JSON under ``schema/``, both
written by Spark so the folder may live on any shared file system.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from stockledger.sources.tables import define_table_at, table_location
from stockledger.session import fresh_path


def snapshot(spark: SparkSession, df: DataFrame, folder: str) -> None:
    """Write every row of ``df`` and its exact schema to ``folder``."""
    df.write.mode("error").parquet(f"{folder}/data")
    spark.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1) \
        .write.mode("error").text(f"{folder}/schema")


def snapshot_schema(spark: SparkSession, folder: str) -> StructType:
    text = spark.read.text(f"{folder}/schema").first()
    if text is None:
        raise ValueError(f"snapshot at {folder} has no schema")
    return StructType.fromJson(json.loads(text[0]))


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of a snapshot under its recorded schema, checked against the data files."""
    schema = snapshot_schema(spark, folder)
    data = spark.read.parquet(f"{folder}/data")
    found = {f.name: f.dataType for f in data.schema.fields}
    for f in schema.fields:
        if found.get(f.name) != f.dataType:
            raise ValueError(f"snapshot column {f.name} is {found.get(f.name)}, "
                             f"schema says {f.dataType}")
    if len(found) != len(schema.fields):
        raise ValueError("snapshot data has columns its schema does not list")
    return data.select(*[f.name for f in schema.fields])


def restore(spark: SparkSession, folder: str, table: str) -> str:
    """Replace ``table``'s rows and schema with the snapshot's; returns the new location.

    The snapshot's schema is checked against its data first; the rows are
    copied to a fresh location (never read from the table being replaced)
    and the table is re-defined there with the snapshot's exact columns.
    """
    schema = snapshot_schema(spark, folder)
    rows = read_snapshot(spark, folder)
    location = fresh_path(spark, "restore")
    rows.write.mode("error").parquet(location)
    define_table_at(spark, table, schema, location)
    return location


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row with the ``length`` of each Parquet file under ``folder``, from file listings
    only: the binary-file source reads no content when only this column is selected."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true").load(folder).select("length"))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the Parquet files under ``folder``."""
    return int(listed_files(spark, folder).agg(F.sum("length")).first()[0] or 0)


def compact(spark: SparkSession, table: str, target_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite a table into about ``bytes / target_bytes`` evenly filled files.

    Rows and schema are unchanged; the compacted files go to a new location
    that the table is then pointed at.  Returns that location.
    """
    df = spark.table(table)
    schema = df.schema
    files = max(1, math.ceil(folder_bytes(spark, table_location(spark, table)) / target_bytes))
    location = fresh_path(spark, "compact")
    df.repartition(files).write.mode("error").parquet(location)
    define_table_at(spark, table, schema, location)
    return location
