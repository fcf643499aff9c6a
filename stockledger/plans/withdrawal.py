"""Takes landing batches back out of the transaction table after they were merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger import schemas
from stockledger.functions.rules import valid_transaction
from stockledger.operators.conform import run_time
from stockledger.operators.history import merge_transactions
from stockledger.session import cut_lineage
from stockledger.sources.tables import append_table, qualified, replace_table

WITHDRAWN = "withdrawn_batch"


def without_withdrawn(spark: SparkSession, feed: DataFrame, namespace: str) -> DataFrame:
    """Feed rows of all batches but those withdrawn in ``namespace``."""
    if not spark.catalog.tableExists(f"{namespace}.{WITHDRAWN}"):
        return feed
    withdrawn = spark.table(qualified(namespace, WITHDRAWN)).select("batch_id").distinct()
    return feed.join(withdrawn, "batch_id", "left_anti").select(*feed.columns)


def largest_batch(feed: DataFrame) -> int | None:
    """The batch with the most rows, the smallest of several."""
    top = feed.groupBy("batch_id").count().orderBy(F.desc("count"), "batch_id").first()
    return top and top["batch_id"]


def withdraw_batches(spark: SparkSession, baseline: DataFrame, landed: DataFrame,
                     batch_ids: list[int], table: str, namespace: str, run_ts=None) -> DataFrame:
    """Rewrite ``table`` as if the given batches had never arrived; returns its rows.

    ``baseline`` is the table as it stood before any feed row was merged, ``landed`` holds all
    feed rows since.  Only ids that the batches touched are merged anew, from what the other
    batches say about them.  The batches are recorded first, so that later merges into
    ``namespace`` leave them out, and a run that stopped can be repeated.  Batches that never
    landed change nothing and are not recorded: if they land later, they count.
    """
    chosen = landed.where(F.col("batch_id").isin(list(batch_ids)))
    found = chosen.select("batch_id").distinct()
    if found.isEmpty():
        return spark.table(table)
    append_table(spark, without_withdrawn(spark, found, namespace).withColumn(
        "withdrawn_at", run_time(run_ts)), qualified(namespace, WITHDRAWN))
    touched = cut_lineage(chosen.where(valid_transaction()).select("transaction_id").distinct())

    def of_touched(rows: DataFrame) -> DataFrame:
        return rows.join(touched, "transaction_id", "left_semi").select(*rows.columns)

    others = without_withdrawn(spark, landed.where(valid_transaction()), namespace)
    rebuilt = merge_transactions(of_touched(baseline), of_touched(others), run_time(run_ts))
    untouched = spark.table(table).join(touched, "transaction_id", "left_anti")
    replace_table(spark, untouched.unionByName(rebuilt), table, "withdrawn_txn",
                  schemas.INVENTORY_TRANSACTION)
    return spark.table(table)
