"""Data-quality jobs over the feeds and the target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger import schemas
from stockledger.operators import quality
from stockledger.operators.conform import conform_transactions
from stockledger.operators.history import first_loaded_transactions
from stockledger.operators.keys import minimal_keys
from stockledger.operators.reconcile import reconcile
from stockledger.plans import DEFAULT_RUN_TS
from stockledger.session import fresh_namespace
from stockledger.sources.feeds import INVENTORY_TABLES, read_table, table_path, txn_feed
from stockledger.sources.tables import append_table, create_table, qualified, save_new_table

RECONCILED_COLUMNS = ["inventory_id", "upc", "sku", "product_name", "quantity", "unit_price",
                      "transaction_date", "transaction_type"]


def quality_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows breaking a quality rule, with a flag per rule."""
    return quality.quality_violations(read_table(spark, data_dir, "txn_feed"))


def line_value_overflow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose line value does not fit DECIMAL(12,2)."""
    return quality.line_value_overflow(read_table(spark, data_dir, "txn_feed"))


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of every column of every inventory table."""
    return quality.null_profile({t: read_table(spark, data_dir, t) for t in INVENTORY_TABLES})


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied keys occurring more than once in each table."""
    keys = {"header_feed": "inventory_id", "txn_feed": "transaction_id",
            "stock_header": "inventory_id", "stock_txn": "transaction_id", "item_feed": "sku"}
    return quality.duplicate_keys({t: (read_table(spark, data_dir, t), k)
                                   for t, k in keys.items()})


def orphan_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed transactions without a header or a calendar day."""
    return quality.orphan_transactions(read_table(spark, data_dir, "txn_feed"),
                                       [read_table(spark, data_dir, "stock_header"),
                                        read_table(spark, data_dir, "header_feed")])


def empty_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers without transactions."""
    return quality.empty_headers(read_table(spark, data_dir, "stock_header"),
                                 read_table(spark, data_dir, "stock_txn"))


def header_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header ids sent with different business values."""
    return quality.header_conflicts(read_table(spark, data_dir, "header_feed"))


def header_fiscal_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header rows whose fiscal text and numbers disagree."""
    return quality.header_fiscal_mismatch({t: read_table(spark, data_dir, t)
                                           for t in ("header_feed", "stock_header")})


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late, early and undated rows per landing batch."""
    return quality.late_arrivals(read_table(spark, data_dir, "txn_feed"), 72)


def batch_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received, invalid, repeated, known and new rows per landing batch."""
    return quality.batch_load_audit(read_table(spark, data_dir, "txn_feed"),
                                    read_table(spark, data_dir, "stock_txn"))


def source_load_control_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed against loaded rows and value per landing batch."""
    return quality.source_load_control_totals(
        read_table(spark, data_dir, "txn_feed"),
        first_loaded_transactions(read_table(spark, data_dir, "stock_txn")))


def raw_data_key_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys of the feeds' raw JSON payloads."""
    return quality.raw_data_key_profile({t: read_table(spark, data_dir, t)
                                         for t in ("header_feed", "txn_feed")})


def table_health_job(spark: SparkSession, data_dir: str, expectations=None) -> DataFrame:
    """Presence, readability and row-count bounds of the inventory tables."""
    expectations = expectations or [(t, 1, None) for t in INVENTORY_TABLES]
    return quality.table_health(spark, expectations,
                                {t: table_path(data_dir, t) for t, _, _ in expectations})


def reconcile_feed_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids added, removed, changed or unchanged between the feed and the table."""
    return reconcile(read_table(spark, data_dir, "txn_feed"),
                     read_table(spark, data_dir, "stock_txn"), "transaction_id",
                     RECONCILED_COLUMNS)


def enforce_contract(spark: SparkSession, batch: DataFrame, namespace: str,
                     run_ts=None) -> DataFrame:
    """Label a transaction batch, append valid rows to the transaction table and
    rejected rows (with their rules) to the quarantine table.

    The labelled batch is written once to ``<namespace>.transaction_batch``;
    both appends read that copy, so valid + rejected is exactly the batch
    even if the source changes or a task is retried.
    """
    labelled = quality.label_contract(batch)
    staged = qualified(namespace, "transaction_batch")
    save_new_table(spark, labelled, staged)
    staged_df = spark.table(staged)
    txn_table = qualified(namespace, "inventory_transaction")
    create_table(spark, txn_table, schemas.INVENTORY_TRANSACTION)
    append_table(spark, conform_transactions(staged_df.where("is_valid"), run_ts), txn_table)
    append_table(spark, staged_df.where(~F.col("is_valid")),
                 qualified(namespace, "transaction_quarantine"))
    return staged_df


def enforce_txn_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transaction feed into loadable and rejected rows."""
    ns = fresh_namespace(spark, "contract")
    return enforce_contract(spark, txn_feed(spark, table_path(data_dir, "txn_feed")), ns,
                            DEFAULT_RUN_TS)


def header_feed_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received, rejected, repeated, known and new header ids per header landing batch."""
    return quality.header_batch_audit(read_table(spark, data_dir, "header_feed"),
                                      read_table(spark, data_dir, "stock_header"))


def discover_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest sets of columns that identify a row, for each feed and table."""
    tables = [*INVENTORY_TABLES, "txn_feed_v2", "item_feed"]
    return minimal_keys(spark, {t: read_table(spark, data_dir, t)
                                for t in dict.fromkeys(tables)})
