"""Lays out a table so that filters on either of two columns read few of its files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.sources.tables import replace_table


def clustered(df: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """``df`` in ``files`` partitions, each a narrow range of ``first`` and of ``second``.

    The rows are cut into about as many bands by ``first`` as each band is then cut into files
    by ``second``.  Neighbouring bands run through ``second`` in opposite directions, so that a
    file across two bands is narrow as well.  All cuts are made by the number of rows; a value
    that fills several files, or a row that is repeated as often, is cut by the rows' place in
    the input.
    """
    bands = max(1, round(math.sqrt(files)))
    banded = (df.withColumn("__place", F.monotonically_increasing_id())
              .repartitionByRange(bands, first, second, "__place")
              .withColumn("__band", F.spark_partition_id()))
    forward = F.col("__band") % 2 == 0
    return (banded.repartitionByRange(files, "__band", F.when(forward, F.col(second)).asc(),
                                      F.when(~forward, F.col(second)).desc(), "__place")
            .sortWithinPartitions(first, second).drop("__place", "__band"))


def cluster_table(spark: SparkSession, rows: DataFrame, table: str, first: str, second: str,
                  files: int = 64) -> str:
    """Replace ``table``'s files with ``files`` clustered ones that hold ``rows``.

    ``rows`` may be the table's own; they are written to a new folder before the table is
    pointed at it.  Returns that folder.
    """
    if files < 1:
        raise ValueError(f"a table needs at least one file, not {files}")
    return replace_table(spark, clustered(rows, first, second, files), table, "clustered",
                         rows.schema)


def with_data_file(table: DataFrame) -> DataFrame:
    """The table's rows with the name of the file that holds each."""
    return table.select("*", F.col("_metadata.file_name").alias("data_file"))
