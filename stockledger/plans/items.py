"""Item master jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import items
from stockledger.operators.names import similar_item_names
from stockledger.operators.summaries import inventory_value_by_category
from stockledger.session import fresh_namespace
from stockledger.sources.feeds import read_table
from stockledger.sources.tables import qualified, replace_table


def parse_item_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item numeric text read as decimals, row by row."""
    return items.parse_item_numbers(read_table(spark, data_dir, "item_feed"))


def cleanse_numeric(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Write the item rows with decimal numbers to ``table``; return the cleansing report."""
    replace_table(spark, items.cleaned_items(raw), table, "items_clean")
    return items.cleanse_numeric_report(raw)


def cleanse_numeric_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, repaired, failed and missing counts per numeric item column."""
    ns = fresh_namespace(spark, "masterdata")
    return cleanse_numeric(spark, read_table(spark, data_dir, "item_feed"),
                           qualified(ns, "item_clean"))


def refresh_item_master(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Write the current item master (latest version per SKU) to ``table``."""
    replace_table(spark, items.latest_item_master(raw), table, "item_master")
    return spark.table(table)


def latest_item_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current item master from the raw item records."""
    ns = fresh_namespace(spark, "masterdata")
    return refresh_item_master(spark, read_table(spark, data_dir, "item_feed"),
                               qualified(ns, "item_master"))


def item_price_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List-price changes between item versions."""
    return items.item_price_changes(read_table(spark, data_dir, "item_feed"))


def sku_upc_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs with several UPCs and UPCs with several SKUs."""
    return items.sku_upc_conflicts(read_table(spark, data_dir, "item_feed"))


def item_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-product clusters of SKUs linked by shared UPCs."""
    return items.item_clusters(read_table(spark, data_dir, "item_feed"))


def inventory_value_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction value per item category and month."""
    master = items.latest_item_master(read_table(spark, data_dir, "item_feed"))
    return inventory_value_by_category(read_table(spark, data_dir, "stock_txn"), master)


def item_master_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of each item record, with parsed numbers."""
    return items.item_master_history(read_table(spark, data_dir, "item_feed"))


def similar_item_names_job(spark: SparkSession, data_dir: str,
                           threshold: float = 0.8) -> DataFrame:
    """Items of the current master whose names are the same or nearly so."""
    master = items.latest_item_master(read_table(spark, data_dir, "item_feed"))
    return similar_item_names(master, threshold)
