"""Load jobs: conform, the daily inventory load, positional inserts, deployment,
schema evolution, merges, deduplication, history, snapshots and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from stockledger import schemas
from stockledger.functions.dates import utc_month
from stockledger.operators import quality, summaries
from stockledger.operators.conform import (conform_headers, conform_transactions,
                                           evolve_transactions_v2, run_time)
from stockledger.operators.history import (first_loaded_transactions, header_versions,
                                           merge_transactions)
from stockledger.plans import DEFAULT_RUN_TS
from stockledger.plans.withdrawal import without_withdrawn
from stockledger.session import fresh_namespace, fresh_path
from stockledger.sources import snapshots
from stockledger.sources.feeds import (read_table, source_headers, source_transactions,
                                       table_path, txn_feed)
from stockledger.sources.layout import cluster_table, with_data_file
from stockledger.sources.tables import (add_missing_columns, append_table, as_text,
                                        create_table, deploy_inventory_objects,
                                        insert_by_position, qualified, replace_partitions,
                                        replace_table, save_new_table)


def conform_headers_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                        actor: str = "etl_process") -> DataFrame:
    """Header feed read under the source schema and conformed to the header table."""
    return conform_headers(source_headers(spark, table_path(data_dir, "header_feed")),
                           run_ts, actor)


def conform_transactions_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                             actor: str = "etl_process") -> DataFrame:
    """Transaction feed read under the source schema and conformed with line values."""
    return conform_transactions(source_transactions(spark, table_path(data_dir, "txn_feed")),
                                run_ts, actor)


def _rejects(labelled: DataFrame, not_null: list[str]) -> DataFrame:
    rules = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"{c}_null"))
                                      for c in not_null]))
    return labelled.withColumn("broken_rules", rules)


def inventory_load(spark: SparkSession, headers_src: DataFrame, txns_src: DataFrame,
                   namespace: str, run_ts=None, catalog: str = "spark_catalog") -> DataFrame:
    """The daily load: conform both feeds, validate both, append, then report.

    1. Conform and audit both batches; label every row with the NOT NULL
       rules of its target (a NULL line value marks overflow).
    2. Stage both labelled batches as tables: the run fails here, before
       either target is touched, if anything is wrong with either batch.
    3. Append valid rows to ``inventory_header`` / ``inventory_transaction``
       and rejected rows, with their broken rules, to quarantine tables.
    4. Write the quality report and the fiscal summary over the targets.

    Returns one row: status, rows in both targets, rows written and rejected,
    run time, catalog and schema.
    """
    ts = run_time(run_ts)
    h = _rejects(conform_headers(headers_src, run_ts),
                 schemas.not_null_columns(schemas.INVENTORY_HEADER))
    t = _rejects(conform_transactions(txns_src, run_ts),
                 schemas.not_null_columns(schemas.INVENTORY_TRANSACTION))
    staged = {}
    obs = {}
    for name, df in (("header", h), ("transaction", t)):
        obs[name] = Observation(f"{name}_batch")
        observed = df.observe(obs[name], F.count_if(F.size("broken_rules") == 0).alias("valid"),
                              F.count_if(F.size("broken_rules") > 0).alias("rejected"))
        table = qualified(namespace, f"{name}_batch", catalog)
        save_new_table(spark, observed, table)
        staged[name] = spark.table(table)
    header_table = qualified(namespace, "inventory_header", catalog)
    txn_table = qualified(namespace, "inventory_transaction", catalog)
    for name, table, schema in (("header", header_table, schemas.INVENTORY_HEADER),
                                ("transaction", txn_table, schemas.INVENTORY_TRANSACTION)):
        create_table(spark, table, schema)
        batch = staged[name]
        append_table(spark, batch.where(F.size("broken_rules") == 0).drop("broken_rules"), table)
        append_table(spark, batch.where(F.size("broken_rules") > 0),
                     qualified(namespace, f"{name}_quarantine", catalog))
    headers, txns = spark.table(header_table), spark.table(txn_table)
    save_new_table(spark, quality.quality_report(txns), qualified(namespace, "quality_report", catalog))
    save_new_table(spark, summaries.fiscal_summary(headers, txns),
                   qualified(namespace, "fiscal_summary", catalog))
    written = sum(int(o.get["valid"]) for o in obs.values())
    rejected = sum(int(o.get["rejected"]) for o in obs.values())
    counts = quality.row_counts({"h": headers, "t": txns}).agg(F.sum("row_count").alias("n"))
    return counts.select(
        F.lit("SUCCESS").alias("status"), F.col("n").cast("bigint").alias("records_processed"),
        F.lit(written).cast("bigint").alias("records_written"),
        F.lit(rejected).cast("bigint").alias("records_rejected"),
        ts.alias("timestamp"), F.lit(catalog).alias("catalog"), F.lit(namespace).alias("schema"))


def insert_headers_by_position(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Insert conformed header rows, given as text, into ``table`` by position."""
    insert_by_position(spark, as_text(rows), table)
    return spark.table(table)


def insert_headers_by_position_job(spark: SparkSession, data_dir: str,
                                   run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Conformed feed headers inserted by position into a new header table."""
    ns = fresh_namespace(spark, "seed")
    table = qualified(ns, "inventory_header")
    stored = read_table(spark, data_dir, "stock_header").schema
    create_table(spark, table, stored)
    return insert_headers_by_position(spark, conform_headers_job(spark, data_dir, run_ts), table)


def deploy_inventory_objects_job(spark: SparkSession, data_dir: str,
                                 catalog: str | None = None) -> DataFrame:
    """Create the inventory schemas, tables, views and function if absent."""
    return deploy_inventory_objects(spark, read_table(spark, data_dir, "stock_header").schema,
                                    read_table(spark, data_dir, "stock_txn").schema, catalog)


def evolve_and_load(spark: SparkSession, v2: DataFrame, table: str, namespace: str,
                    run_ts=None) -> DataFrame:
    """Load rows of the changed feed schema: widen the table, convert, check, append.

    Returns the appended rows (read back from the staged batch).
    """
    converted = evolve_transactions_v2(v2, run_ts)
    required = [c for c in schemas.not_null_columns(schemas.INVENTORY_TRANSACTION)
                if c not in ("created_date", "updated_date", "created_by", "updated_by")]
    labelled = _rejects(converted, required)
    staged = qualified(namespace, "v2_batch")
    save_new_table(spark, labelled, staged)
    batch = spark.table(staged)
    add_missing_columns(spark, table, converted)
    valid = batch.where(F.size("broken_rules") == 0).drop("broken_rules")
    append_table(spark, valid, table)
    append_table(spark, batch.where(F.size("broken_rules") > 0),
                 qualified(namespace, "v2_quarantine"))
    return valid


def upsert_transactions(spark: SparkSession, target: DataFrame, feed: DataFrame, table: str,
                        namespace: str, run_ts=None) -> DataFrame:
    """Merge valid feed rows into the transaction table (one row per id); invalid
    feed rows go to quarantine.  The merged table is written to a new location.
    Rows of batches withdrawn in ``namespace`` are left out."""
    labelled = quality.label_contract(without_withdrawn(spark, feed, namespace))
    staged = qualified(namespace, "feed_batch")
    replace_table(spark, labelled, staged, "feed_batch")
    batch = spark.table(staged)
    append_table(spark, batch.where(~F.col("is_valid")), qualified(namespace, "feed_quarantine"))
    merged = merge_transactions(target, batch.where("is_valid"), run_time(run_ts))
    replace_table(spark, merged, table, "merged_txn", schemas.INVENTORY_TRANSACTION)
    return spark.table(table)


def upsert_transactions_job(spark: SparkSession, data_dir: str,
                            run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The transaction table with the feed merged in."""
    ns = fresh_namespace(spark, "upsert")
    return upsert_transactions(spark, read_table(spark, data_dir, "stock_txn"),
                               txn_feed(spark, table_path(data_dir, "txn_feed")),
                               qualified(ns, "inventory_transaction"), ns, run_ts)


def dedupe_transaction_table(spark: SparkSession, table: str) -> DataFrame:
    """Keep the first-loaded row per transaction id; the table moves to a new location."""
    deduped = first_loaded_transactions(spark.table(table))
    replace_table(spark, deduped, table, "dedupe_txn", spark.table(table).schema)
    return spark.table(table)


def header_history(spark: SparkSession, headers: DataFrame, table: str) -> DataFrame:
    """Write the header version history to ``table``."""
    replace_table(spark, header_versions(headers), table, "header_history")
    return spark.table(table)


def header_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of the header feed."""
    ns = fresh_namespace(spark, "history")
    return header_history(spark, read_table(spark, data_dir, "header_feed"),
                          qualified(ns, "header_history"))


def snapshot_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table exported to a snapshot folder and read back."""
    folder = fresh_path(spark, "snapshot")
    snapshots.snapshot(spark, read_table(spark, data_dir, "stock_txn"), folder)
    return snapshots.read_snapshot(spark, folder)


def export_fiscal_partitions(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Export transactions into ``table``, one partition (subfolder) per UTC month.

    Months present in ``df`` are replaced, all others are left as they are.
    Returns the table's rows.
    """
    replace_partitions(spark, df.withColumn("txn_month", utc_month("transaction_date")), table,
                       "txn_month", "export")
    return spark.table(table).select(*df.columns, "txn_month")


def export_fiscal_partitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table exported by month and read back."""
    ns = fresh_namespace(spark, "export")
    return export_fiscal_partitions(spark, read_table(spark, data_dir, "stock_txn"),
                                    qualified(ns, "transactions_by_month"))


def clustered_table_layout_job(spark: SparkSession, data_dir: str,
                               file_count: int = 64) -> DataFrame:
    """The transaction table laid out so that filters on SKU or day read few files; its rows
    with the file that holds each."""
    table = qualified(fresh_namespace(spark, "layout"), "inventory_transaction")
    cluster_table(spark, read_table(spark, data_dir, "stock_txn"), table, "sku",
                  "transaction_date", file_count)
    return with_data_file(spark.table(table))
