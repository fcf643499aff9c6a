"""Brings header records into standard form, so that spelling variants of locations and fiscal
periods don't split the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.functions.rules import normalize_code, trimmed
from stockledger.session import fresh_namespace, fresh_path
from stockledger.sources.feeds import read_table
from stockledger.sources.tables import qualified

STANDARD_COLUMNS = ["location_id", "fiscal_period", "fiscal_year", "fiscal_month",
                    "fiscal_quarter"]
# A year, an optional dash or slash, and a month of one or two digits.
PERIOD = "^([0-9]{4})[-/]?(0?[1-9]|1[0-2])$"


def standardize_headers(headers: DataFrame) -> DataFrame:
    """Header rows with standard locations and periods, and the columns that this changed.

    Locations read ``LOC-0012`` and periods ``2025-07``.  A period that can't be read is taken
    from the fiscal year and month if these are valid, else it is NULL.  The fiscal numbers
    follow from the period and stay as they are without one.
    """
    code = normalize_code("location_id")
    location = F.when(code != "", F.regexp_replace(code, "^LOC([0-9]+)$", "LOC-$1"))
    text = trimmed("fiscal_period")
    readable = F.coalesce(text.rlike(PERIOD), F.lit(False))
    valid = F.col("fiscal_year").between(1000, 9999) & F.col("fiscal_month").between(1, 12)

    def number(group: int, otherwise: str):
        found = F.when(readable, F.regexp_extract(text, PERIOD, group))
        return F.coalesce(found.try_cast("int"), F.when(valid, F.col(otherwise)))

    parts = headers.select("*", location.alias("__location_id"),
                           number(1, "fiscal_year").alias("__year"),
                           number(2, "fiscal_month").alias("__month"))
    year, month = F.col("__year"), F.col("__month")
    standard = {
        "location_id": F.col("__location_id"),
        "fiscal_period": F.when(month.isNotNull(), F.format_string("%04d-%02d", year, month)),
        "fiscal_year": F.coalesce(year, "fiscal_year"),
        "fiscal_month": F.coalesce(month, "fiscal_month"),
        "fiscal_quarter": F.coalesce(F.ceil(month / 3).cast("int"), "fiscal_quarter"),
    }
    repaired = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(standard[c]), F.lit(c))
                                  for c in STANDARD_COLUMNS]), lambda c: c.isNotNull())
    return parts.select("inventory_id", *[standard[c].alias(c) for c in STANDARD_COLUMNS],
                        "batch_id", "received_at", repaired.alias("repaired_columns"))


def write_standard_headers(spark: SparkSession, headers: DataFrame, namespace: str) -> DataFrame:
    """Write the standardized headers, those that still lack a business value set apart.

    All rows are written once, in two partitions of ``header_record``.  The views
    ``standard_header`` and ``header_quarantine`` show one each.  Returns all rows.
    """
    rows = standardize_headers(headers)
    complete = F.lit(True)
    for column in ["inventory_id", *STANDARD_COLUMNS]:
        complete = complete & F.col(column).isNotNull()
    table = qualified(namespace, "header_record")
    (rows.withColumn("is_complete", complete).write.format("parquet").partitionBy("is_complete")
     .option("path", fresh_path(spark, "headers")).saveAsTable(table))
    for view, condition in (("standard_header", "is_complete"),
                            ("header_quarantine", "NOT is_complete")):
        spark.sql(f"CREATE OR REPLACE VIEW {qualified(namespace, view)} AS "
                  f"SELECT {', '.join(rows.columns)} FROM {table} WHERE {condition}")
    return spark.table(table).drop("is_complete")


def standardize_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header feed with locations and fiscal periods in standard form."""
    return write_standard_headers(spark, read_table(spark, data_dir, "header_feed"),
                                  fresh_namespace(spark, "headers"))
