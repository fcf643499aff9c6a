"""Streaming loads, deduplication, aggregates and merges over landing feeds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockledger import schemas
from stockledger.functions.dates import utc_date
from stockledger.functions.numeric import exact_line_value
from stockledger.functions.rules import (missing_upc, negative_quantity, nonpositive_price,
                                         normalize_code, valid_transaction)
from stockledger.operators.conform import conform_transactions
from stockledger.operators.history import (first_per_key, header_table_from_state,
                                           merge_latest_headers)
from stockledger.sources.tables import (create_partitioned_table, ddl_columns, define_table_at,
                                        replace_partitions, replace_table, table_location)


def read_landing(spark: SparkSession, folder: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files landing in ``folder`` under ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*schema.names)


def start_stream(df: DataFrame, checkpoint: str, handler=None, mode: str = "append",
                 available_now: bool = True, sink_path: str | None = None) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``handler`` or appends to ``sink_path``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _quarantine(spark: SparkSession, df: DataFrame, table: str, epoch: int) -> None:
    """Put one micro-batch's rejected rows in partition ``epoch`` of ``table``; a replayed
    epoch re-points that partition at the new rows."""
    replace_partitions(spark, df.withColumn("epoch", F.lit(epoch)), table, "epoch", "quarantine")


# A micro-batch with at most this many keys ships them to every task that
# scans the output's keys, so the output is probed in place without a shuffle.
BROADCAST_KEYS_MAX = 500_000


def _unseen(spark: SparkSession, rows: DataFrame, table: str, key: str) -> DataFrame:
    """Rows of a micro-batch whose key the output table does not hold yet.

    The batch's keys are counted first; when few enough, they are broadcast
    into a semi-join over the output's key column (a scan of one column, no
    shuffle of the output), else a shuffled anti-join is used.
    """
    if not spark.catalog.tableExists(table.replace("`", "")):
        return rows
    keys = rows.select(key)
    if keys.count() <= BROADCAST_KEYS_MAX:
        seen = spark.table(table).select(key).join(F.broadcast(keys), key, "left_semi")
        return rows.join(seen.distinct(), key, "left_anti")
    return rows.join(spark.table(table).select(key).distinct(), key, "left_anti")


def load_log_name(table: str) -> str:
    """Name of the table beside ``table`` that keeps the feed rows loaded into it."""
    return table[:-1] + "_load_log`" if table.endswith("`") else f"{table}_load_log"


def incremental_transaction_load(spark: SparkSession, landing: str, table: str,
                                 checkpoint: str, quarantine_table: str, run_ts=None,
                                 available_now: bool = True) -> StreamingQuery:
    """Load each new transaction id's earliest valid feed row into ``table``.

    The earliest row by (received_at, batch_id, row) counts, whatever the order in which
    files arrive.  A log beside the table keeps the feed row chosen for each id, one partition
    per micro-batch.  Rows of new ids are appended.  When an earlier row arrives for an id
    that was loaded from the feed, it takes the place of the later one in a new version of the
    table.  Ids that the table held before are never touched.  Invalid rows go to the
    quarantine table.

    The log is written before the table and a replayed micro-batch takes its choice from
    there, so a stop at any moment neither loses nor repeats a row.
    """
    log = load_log_name(table)
    columns = schemas.TXN_FEED.names
    create_partitioned_table(
        spark, log, ddl_columns(schemas.TXN_FEED) + ", `epoch` bigint", "epoch", "load-log")

    def choose(s: SparkSession, first: DataFrame, epoch: int) -> DataFrame:
        """Rows of ``first`` whose id is new, or that are earlier than the id's loaded row."""
        ids = first.select("transaction_id")
        near = F.broadcast(ids) if ids.count() <= BROADCAST_KEYS_MAX else ids
        order = ["received_at", "batch_id", *columns]
        row = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)])
        # Joins alone, no union: Spark miscounts the partitions of a union of shuffled inputs
        # that is joined on their key.
        loaded = (s.table(log).where(F.col("epoch") < epoch)
                  .join(near, "transaction_id", "left_semi")
                  .groupBy("transaction_id").agg(F.min(row).alias("loaded")))
        held = (s.table(table).select("transaction_id").join(near, "transaction_id", "left_semi")
                .distinct().withColumn("held", F.lit(True)))
        return (first.join(loaded, "transaction_id", "left")
                .join(held, "transaction_id", "left")
                .where(F.when(F.col("loaded").isNull(), F.col("held").isNull())
                       .otherwise(row < F.col("loaded")))
                .select(*columns))

    def handle(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        flagged = batch.withColumn("__valid", valid_transaction()).persist()
        _quarantine(s, flagged.where(~F.col("__valid")).drop("__valid"), quarantine_table, epoch)
        now = F.col("epoch") == epoch
        if s.table(log).where(now).isEmpty():
            first = first_per_key(flagged.where(F.col("__valid")).drop("__valid"),
                                  "transaction_id", ["received_at", "batch_id"]).persist()
            chosen = choose(s, first, epoch).withColumn("epoch", F.lit(epoch).cast("bigint"))
            replace_partitions(s, chosen, log, "epoch", "load-log")
            first.unpersist()
        flagged.unpersist()
        chosen = s.table(log).where(now).drop("epoch")
        earlier = s.table(log).where(F.col("epoch") < epoch).select("transaction_id")
        rows = conform_transactions(chosen, run_ts)
        if chosen.join(earlier, "transaction_id", "left_semi").isEmpty():
            _unseen(s, rows, table, "transaction_id").write.insertInto(table)
        else:
            current = s.table(table)
            kept = current.join(chosen.select("transaction_id"), "transaction_id", "left_anti")
            replace_table(s, kept.select(*current.columns).union(rows), table, "earlier-rows",
                          current.schema)

    return start_stream(read_landing(spark, landing, schemas.TXN_FEED), checkpoint, handle,
                        available_now=available_now)


def dedupe_transactions(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Pass on each transaction id once: its first row to arrive, to ``output``.

    Within a micro-batch the first row is the least (batch_id, received_at,
    row); ids already emitted (the output's own ids, the job's state) are
    dropped, so a replayed micro-batch emits nothing twice.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        first = first_per_key(batch, "transaction_id", ["batch_id", "received_at"])
        if batch.count() > BROADCAST_KEYS_MAX:
            # Used once, so that a large micro-batch needn't fit into the executors' storage.
            emitted = s.table(output).select("transaction_id")
            first.join(emitted, "transaction_id", "left_anti").write.insertInto(output)
            return
        first = first.persist()
        _unseen(s, first, output, "transaction_id").write.insertInto(output)
        first.unpersist()

    return start_stream(read_landing(spark, landing, schemas.TXN_FEED), checkpoint, handle,
                  available_now=available_now)


def _epoch_folder(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch}-{uuid.uuid4().hex[:8]}"


def _location_if_exists(spark: SparkSession, table: str) -> str | None:
    if spark.catalog.tableExists(table.replace("`", "")):
        return table_location(spark, table)
    return None


def _applied(location: str | None, epoch: int) -> bool:
    """Whether a table location is the folder written for micro-batch ``epoch``."""
    return bool(location) and location.rstrip("/").rsplit("/", 1)[-1].startswith(
        f"epoch={epoch}-")


def merge_groups(spark: SparkSession, updates: DataFrame, table: str, keys: list[str],
                 root: str, epoch: int) -> None:
    """Replace the rows of ``table`` whose keys appear in ``updates`` (NULL keys match).

    The merged result is written to a new folder ``<root>/epoch=<n>-<id>`` and
    the table is pointed there.  If the table already points at a folder of
    this epoch the micro-batch was applied before, and nothing is done.
    """
    location = _epoch_folder(root, epoch)
    current = _location_if_exists(spark, table)
    if _applied(current, epoch):
        return
    updates = updates.persist()  # else the stateful aggregation would run for each use
    merged = updates
    if current:
        old = spark.table(table)
        cond = None
        for k in keys:
            c = old[k].eqNullSafe(updates[k])
            cond = c if cond is None else cond & c
        merged = old.join(updates, cond, "left_anti").unionByName(updates)
    merged.write.mode("error").parquet(location)
    updates.unpersist()
    define_table_at(spark, table, updates.schema, location)


def daily_movement_stream(feed: DataFrame) -> DataFrame:
    """Running totals per UTC day and normalized type over a feed stream."""
    return (feed.groupBy(utc_date("transaction_date").alias("txn_day"),
                         normalize_code("transaction_type").alias("transaction_type"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("quantity").cast("bigint").alias("quantity_sum"),
                 F.sum(exact_line_value("quantity", "unit_price")).cast("decimal(38,2)")
                 .alias("value_sum")))


def quality_by_batch_stream(feed: DataFrame) -> DataFrame:
    """Rows and rule breaks per landing batch over a feed stream."""
    return (feed.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(missing_upc()).cast("bigint").alias("missing_upc"),
                 F.count_if(negative_quantity()).cast("bigint").alias("negative_quantity"),
                 F.count_if(nonpositive_price()).cast("bigint").alias("nonpositive_price"),
                 F.count_if(~valid_transaction()).cast("bigint").alias("invalid_rows")))


def maintain_aggregate(spark: SparkSession, aggregate: DataFrame, keys: list[str], table: str,
                       root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to a streaming aggregate by merging each update."""
    def handle(updates: DataFrame, epoch: int) -> None:
        merge_groups(updates.sparkSession, updates, table, keys, root, epoch)

    return start_stream(aggregate, checkpoint, handle, mode="update", available_now=available_now)


def streaming_daily_movement(spark: SparkSession, landing: str, table: str, root: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Daily movement totals per day and type, updated as rows (late or not) arrive."""
    agg = daily_movement_stream(read_landing(spark, landing, schemas.TXN_FEED))
    return maintain_aggregate(spark, agg, ["txn_day", "transaction_type"], table, root,
                              checkpoint, available_now)


def streaming_quality_by_batch(spark: SparkSession, landing: str, table: str, root: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Quality counts per landing batch, updated as rows arrive."""
    agg = quality_by_batch_stream(read_landing(spark, landing, schemas.TXN_FEED))
    return maintain_aggregate(spark, agg, ["batch_id"], table, root, checkpoint, available_now)


def _fold_touched(spark: SparkSession, state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a header batch into the state, recomputing only the ids it touches.

    With few enough ids in the batch, they are broadcast: untouched state rows
    pass through a broadcast anti-join (no shuffle of the state) and only the
    touched rows are regrouped with the batch.
    """
    if state is None:
        return merge_latest_headers(None, batch)
    ids = batch.where(F.col("inventory_id").isNotNull()).select("inventory_id").distinct()
    if ids.count() > BROADCAST_KEYS_MAX:
        return merge_latest_headers(state, batch)
    touched = state.join(F.broadcast(ids), "inventory_id", "left_semi")
    untouched = state.join(F.broadcast(ids), "inventory_id", "left_anti")
    return untouched.unionByName(merge_latest_headers(touched, batch))


def header_upsert(spark: SparkSession, landing: str, table: str, state_table: str, root: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the header table at one current row per id from the header feed.

    Each micro-batch is folded into a per-id state (which remembers the
    ordering key of the chosen row and the first arrival); the header table
    is rewritten from that state.  Folding is max/min per id, so replaying a
    micro-batch changes nothing, and a micro-batch whose header table was
    already written is skipped.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        if _applied(_location_if_exists(s, table), epoch):
            return
        current = _location_if_exists(s, state_table)
        new_state = _fold_touched(s, s.table(state_table) if current else None, batch)
        state_loc = _epoch_folder(f"{root.rstrip('/')}/state", epoch)
        new_state.write.mode("error").parquet(state_loc)
        define_table_at(s, state_table, new_state.schema, state_loc)
        header_loc = _epoch_folder(f"{root.rstrip('/')}/header", epoch)
        header = header_table_from_state(s.table(state_table))
        header.write.mode("error").parquet(header_loc)
        define_table_at(s, table, header.schema, header_loc)

    return start_stream(read_landing(spark, landing, schemas.HEADER_FEED), checkpoint, handle,
                  available_now=available_now)


def windowed_value(spark: SparkSession, landing: str, output: str, checkpoint: str,
                   window: str = "1 hour", watermark: str = "48 hours",
                   available_now: bool = True) -> StreamingQuery:
    """Hourly value per inventory id, appended once the watermark closes each window.

    Rows later than the watermark (48 hours behind the latest transaction
    time seen) are dropped by the engine.
    """
    feed = read_landing(spark, landing, schemas.TXN_FEED)
    agg = (feed.withWatermark("transaction_date", watermark)
           .groupBy(F.window("transaction_date", window), "inventory_id")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.sum(exact_line_value("quantity", "unit_price")).cast("decimal(38,2)")
                .alias("value_sum"))
           .select(F.col("window.start").alias("window_start"),
                   F.col("window.end").alias("window_end"), "inventory_id", "rows",
                   "value_sum"))
    return start_stream(agg, checkpoint, None, mode="append", available_now=available_now,
                  sink_path=output)
