"""Works off the transaction quarantine with what the item master knows."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.functions.rules import broken_contract_rules, normalize_code, trimmed
from stockledger.operators.conform import conform_transactions
from stockledger.schemas import TXN_BUSINESS
from stockledger.sources.tables import (append_table, qualified, replace_table, save_new_table,
                                        table_location)


def code_answers(items: DataFrame) -> DataFrame:
    """The SKU of each UPC and the UPC of each SKU, where the item master has only one."""
    codes = (items.select(normalize_code("sku").alias("sku"), trimmed("upc").alias("upc"))
             .where("sku <> '' and upc <> ''"))

    def only(asked: str, known: str) -> DataFrame:
        return (codes.groupBy(F.col(known).alias("known_code"))
                .agg(F.min(asked).alias("answer"), F.max(asked).alias("other"))
                .where("answer = other")
                .select(F.lit(asked).alias("asked_column"), "known_code", "answer"))

    return only("sku", "upc").unionByName(only("upc", "sku"))


def fill_codes(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Fill a NULL SKU or UPC from the other one; ``filled_column`` names what was filled.

    A row without both, or whose known code is empty, unknown or ambiguous, stays as it is.
    """
    sku, upc = F.col("sku"), F.col("upc")
    asking = rows.withColumn("asked_column", F.when(sku.isNull() & (trimmed(upc) != ""), "sku")
                             .when(upc.isNull() & (normalize_code(sku) != ""), "upc"))
    # Rows that ask for nothing go around the join.
    answered = (asking.where("asked_column is not null")
                .withColumn("known_code", F.coalesce(trimmed("upc"), normalize_code("sku")))
                .join(code_answers(items), ["asked_column", "known_code"], "left"))
    both = answered.unionByName(asking.where("asked_column is null"), allowMissingColumns=True)
    filled = F.when(F.col("answer").isNotNull(), F.col("asked_column"))
    new = {"sku": F.coalesce(sku, F.when(filled == "sku", F.col("answer"))),
           "upc": F.coalesce(upc, F.when(filled == "upc", F.col("answer")))}
    return both.select(*[new.get(c, F.col(c)).alias(c) for c in rows.columns],
                       filled.alias("filled_column"))


def repair_quarantine(spark: SparkSession, quarantine: str, items: DataFrame, table: str,
                      namespace: str, run_ts=None) -> DataFrame:
    """Fill missing codes of quarantined transactions and load those that became valid.

    Returns every quarantined row with what was filled and the rules still broken.  Rows that
    still break one stay in ``quarantine``, with these rules.

    The outcome is written once for each version of the quarantine, and its name marks the rows
    it loads (``created_by``).  A run repeated after a stop goes on from that outcome: it loads
    only what is missing, and rows quarantined in the meantime stay for the next run.
    """
    version = hashlib.sha256(table_location(spark, quarantine).encode()).hexdigest()[:12]
    name = f"repair_{version}"
    outcome = qualified(namespace, name)
    source = spark.table(quarantine)
    if not spark.catalog.tableExists(f"{namespace}.{name}"):
        rows = fill_codes(source.withColumn("rejected", F.struct(*source.columns)), items)
        rules = broken_contract_rules()
        save_new_table(spark, rows.withColumn("broken_rules", rules)
                       .withColumn("is_repaired", F.size(rules) == 0), outcome, "repair")
    result = spark.table(outcome)
    loaded = spark.table(table).where(F.col("created_by") == name)
    missing = result.where("is_repaired").select(*TXN_BUSINESS).exceptAll(
        loaded.select(*TXN_BUSINESS))
    append_table(spark, conform_transactions(missing, run_ts, name), table)
    arrived = source.exceptAll(result.select("rejected.*"))
    replace_table(spark, result.where("not is_repaired").select(*source.columns)
                  .unionByName(arrived), quarantine, "quarantine")
    return result.select("transaction_id", "batch_id", "received_at", "sku", "upc",
                         "filled_column", "broken_rules", "is_repaired")
