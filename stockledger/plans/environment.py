"""Brings up a new environment: its objects, their first load and their row counts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.operators.calendar import DEFAULT_END, DEFAULT_START
from stockledger.plans import DEFAULT_RUN_TS
from stockledger.plans.calendars import calendar_refresh
from stockledger.plans.loads import inventory_load
from stockledger.operators.quality import row_counts
from stockledger.sources.feeds import read_table, source_headers, source_transactions, table_path
from stockledger.sources.tables import deploy_inventory_objects, scan_table

OBJECTS = {"inventory_header": "TABLE", "inventory_transaction": "TABLE", "calendar_dim": "TABLE",
           "v_inventory_txn_header": "VIEW", "v_inventory_txn_calendar": "VIEW"}


def roll_out_environment(spark: SparkSession, headers_src: DataFrame, txns_src: DataFrame,
                         header_schema, txn_schema, catalog: str = "spark_catalog",
                         schema_prefix: str = "", run_ts=None) -> DataFrame:
    """Create all inventory objects in ``catalog``, load both feeds and the calendar there.

    The schemas are named ``schema_prefix`` + ``inventory`` and ``masterdata``.  Existing
    tables in the first one raise an error: their rows would count as the new environment's.
    Returns one row per table and view with the rows it holds.
    """
    schema = f"{schema_prefix}inventory"
    taken = [name for name in OBJECTS if spark.catalog.tableExists(f"{catalog}.{schema}.{name}")]
    if taken:
        raise ValueError(f"{catalog}.{schema} already holds {', '.join(taken)}")
    deploy_inventory_objects(spark, header_schema, txn_schema, catalog, schema,
                             f"{schema_prefix}masterdata")
    inventory_load(spark, headers_src, txns_src, schema, run_ts, catalog)
    calendar_refresh(spark, DEFAULT_START, DEFAULT_END, schema, run_ts, catalog)
    counts = row_counts({name: scan_table(spark, schema, name, catalog) for name in OBJECTS})
    is_view = F.col("table_name").isin([name for name, kind in OBJECTS.items() if kind == "VIEW"])
    return counts.select(F.lit(catalog).alias("catalog"), F.lit(schema).alias("schema"),
                         F.col("table_name").alias("object_name"),
                         F.when(is_view, "VIEW").otherwise("TABLE").alias("object_type"),
                         F.col("row_count").cast("bigint").alias("row_count"))


def environment_rollout_job(spark: SparkSession, data_dir: str, catalog: str = "spark_catalog",
                            schema_prefix: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """A new environment filled from both feeds, under a prefix of its own unless one is given."""
    if schema_prefix is None:
        schema_prefix = f"env_{uuid.uuid4().hex[:8]}_"
    return roll_out_environment(
        spark, source_headers(spark, table_path(data_dir, "header_feed")),
        source_transactions(spark, table_path(data_dir, "txn_feed")),
        read_table(spark, data_dir, "stock_header").schema,
        read_table(spark, data_dir, "stock_txn").schema, catalog, schema_prefix, run_ts)
