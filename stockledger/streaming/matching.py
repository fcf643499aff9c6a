"""Matching two feeds that arrive independently: transactions and their headers.

Three tables are the job's durable state: the headers known so far, the transactions that
found no header when they arrived, and the matched rows.  All of them only grow.  A header
becomes known once, in one micro-batch, and releases the transactions that waited for it
then; later ones match it at once.  So no waiting row has to be taken out: what is still
pending are the waiting rows whose header isn't known.

Each table has a partition per micro-batch, which a replay replaces, so a stop at any moment
loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from stockledger import schemas
from stockledger.operators.history import first_loaded_headers, first_per_key
from stockledger.sources.tables import create_partitioned_table, replace_partitions
from stockledger.streaming.feeds import BROADCAST_KEYS_MAX, read_landing, start_stream

KNOWN = "inventory_id string, location_id string, header_received_at timestamp, epoch bigint"
WAITING = "transaction_id string, inventory_id string, batch_id bigint, received_at timestamp"
MATCHED = f"{WAITING}, location_id string, matched_at timestamp"
# The partition of the headers that were known before the feeds started.
BEFORE_ALL = -1


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of a large table whose ``inventory_id`` is among ``ids``; few ids are sent to
    every task, so that the table is read in place and not shuffled."""
    few = ids.count() <= BROADCAST_KEYS_MAX
    return rows.join(F.broadcast(ids) if few else ids, "inventory_id", "left_semi")


def match(transactions: DataFrame, headers: DataFrame) -> DataFrame:
    return transactions.join(headers.drop("epoch"), "inventory_id").select(
        "transaction_id", "inventory_id", "batch_id", "received_at", "location_id",
        F.greatest("received_at", "header_received_at").alias("matched_at"))


def pending_transactions(spark: SparkSession, waiting_table: str, known_table: str) -> DataFrame:
    """Transactions that still have no header, those without an inventory id included."""
    known = spark.table(known_table).select("inventory_id")
    return spark.table(waiting_table).drop("epoch").join(known, "inventory_id", "left_anti")


def match_headers(spark: SparkSession, txn_landing: str, header_landing: str,
                  stock_headers: DataFrame, output: str, known_table: str, waiting_table: str,
                  checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each arriving transaction with its header's location to ``output``.

    A header is the earliest-created one of ``stock_headers`` or else the first that the
    header feed brings for the id.  Repeated transactions are all passed on.
    """
    if not spark.catalog.tableExists(known_table.replace("`", "")):
        create_partitioned_table(spark, waiting_table, f"{WAITING}, epoch bigint", "epoch")
        create_partitioned_table(spark, output, f"{MATCHED}, epoch bigint", "epoch")
    create_partitioned_table(spark, known_table, KNOWN, "epoch")
    if spark.table(known_table).where(F.col("epoch") == BEFORE_ALL).isEmpty():
        stored = first_loaded_headers(stock_headers).select(
            "inventory_id", "location_id", F.lit(None).cast("timestamp")
            .alias("header_received_at"), F.lit(BEFORE_ALL).cast("bigint").alias("epoch"))
        replace_partitions(spark, stored, known_table, "epoch", "known-headers")

    def handle(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        batch = batch.persist()
        arrived = batch.where("txn is not null").select("txn.*")
        first = first_per_key(batch.where("header is not null").select("header.*"),
                              "inventory_id", ["batch_id", "received_at"])
        earlier = s.table(known_table).where(F.col("epoch") < epoch)
        seen = rows_with_ids(earlier, first.select("inventory_id")).select("inventory_id")
        new = first.join(seen, "inventory_id", "left_anti").select(
            "inventory_id", "location_id", F.col("received_at").alias("header_received_at"))

        def put(rows: DataFrame, table: str, name: str) -> None:
            replace_partitions(s, rows.withColumn("epoch", F.lit(epoch).cast("bigint")), table,
                               "epoch", name)

        put(new, known_table, "known-headers")
        known = s.table(known_table).where(F.col("epoch") <= epoch)
        own = rows_with_ids(known, arrived.select("inventory_id").distinct()).persist()
        put(arrived.join(own.select("inventory_id"), "inventory_id", "left_anti"),
            waiting_table, "waiting")
        fresh = known.where(F.col("epoch") == epoch)
        waited = rows_with_ids(s.table(waiting_table).where(F.col("epoch") < epoch),
                               fresh.select("inventory_id"))
        put(match(arrived, own).unionByName(match(waited, fresh)), output, "matched")
        own.unpersist()
        batch.unpersist()

    txns = read_landing(spark, txn_landing, schemas.TXN_FEED, max_files_per_trigger).select(
        F.struct("transaction_id", "inventory_id", "batch_id", "received_at").alias("txn"))
    headers = read_landing(spark, header_landing, schemas.HEADER_FEED, max_files_per_trigger)
    both = txns.unionByName(headers.select(F.struct(*headers.columns).alias("header")),
                            allowMissingColumns=True)
    return start_stream(both, checkpoint, handle, available_now=available_now)
