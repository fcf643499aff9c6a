"""Month-by-month backfill of the transaction table, with well-sized files after every load.

The table is stored in numbered chunks.  A load whose predecessor left one small file writes
that file's rows again together with its own and points the last chunk at the new files;
otherwise it adds a chunk.  Full files are never written again, so a load costs what it
brings, however large the table is.  The files of several loads are written side by side, since
a load often fills a single file, which is one task's work; the table takes the loads one after
another.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger import schemas
from stockledger.functions.dates import utc_month
from stockledger.operators.conform import conform_transactions
from stockledger.operators.quality import label_contract
from stockledger.plans import DEFAULT_RUN_TS
from stockledger.session import fresh_namespace, fresh_path
from stockledger.sources.feeds import read_table, table_path, txn_feed
from stockledger.sources.snapshots import folder_bytes
from stockledger.sources.tables import create_partitioned_table, ddl_columns, qualified

TARGET_BYTES = 128 << 20
# Loads whose files are written at the same time.
LOADS_AT_ONCE = 16
# Share of the target size from which on a file is full.  Files under one half are small; the
# rest is room for files that turn out smaller than expected.
FULL = 0.6
REPORT = ("load_month string, rows_appended bigint, table_rows bigint, file_count bigint, "
          "small_files bigint")
# The load that brought the rows the table started with.
START = "start"
# Table property with the size of a feed row, so that a run after a stop plans the same files.
ROW_BYTES = "backfill.row_bytes"


class Files(NamedTuple):
    """Size, rows and number of some files, and how many are below half the target size."""

    size: int
    rows: int
    count: int
    small: int


class Chunk(NamedTuple):
    """Written files of the table's chunk ``number``; if it ``replaces`` the files that the
    chunk had before, it holds their rows as well."""

    number: int
    location: str
    replaces: bool
    files: Files


def last_chunk(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """Number and folder of the chunk written last."""
    chunks = [int(row[0].split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    if not chunks:
        return None
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION (chunk = {max(chunks)})")
    return max(chunks), about.where("col_name = 'Location'").first()["data_type"]


def file_report(rows: DataFrame, target_bytes: int) -> Files:
    """The files that ``rows`` are read from."""
    files = rows.groupBy("_metadata.file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("size"))
    return Files(*files.select(
        F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0)),
        F.count(F.lit(1)), F.count_if(F.col("size") < target_bytes / 2)).first())


def write_chunk(spark: SparkSession, rows: DataFrame, load: str, number: int, replaces: bool,
                target_bytes: int, expected_bytes: float | None = None) -> Chunk:
    """Write ``rows`` as one file, or as several that are all well-sized.

    ``expected_bytes`` is the size that the rows should take; without it they are written
    once to find out.  The load's name is part of the folder's.
    """
    files = None if expected_bytes is None else max(1, round(expected_bytes / target_bytes))
    while True:
        location = f"{fresh_path(spark, 'chunks')}/load={load}-{number}"
        (rows.coalesce(1) if files == 1 else rows.repartition(files) if files else rows) \
            .write.parquet(location)
        stored = spark.read.schema(rows.schema).parquet(location)
        written = file_report(stored, target_bytes)
        if files == 1 or files and not written.small:
            return Chunk(number, location, replaces, written)
        fitting = max(1, round(written.size / target_bytes))
        rows, files = stored, max(1, min(files - 1, fitting)) if files else fitting


def write_ahead(pool: ThreadPoolExecutor, staged: DataFrame, loads: list[tuple[str, int]],
                last: Chunk, target_bytes: int, row_bytes: float) -> dict[str, Future[Chunk]]:
    """Start writing the chunks of the coming ``loads`` (month and rows) side by side.

    By its rows each load expects how full its predecessor's files are.
    """
    spark = staged.sparkSession

    def write(month, number, replaces, held, months, rows):
        own = staged.where(F.col("load_month").isin(months)).drop("load_month")
        if held:
            own = spark.read.schema(own.schema).parquet(held).unionByName(own)
        return write_chunk(spark, own, month, number, replaces, target_bytes, rows * row_bytes)

    chunks = {}
    number, held, months, rows = last.number, last.location, [], last.files.rows
    full = rows * row_bytes >= FULL * target_bytes and not is_small(last, target_bytes)
    for month, count in loads:
        if full:
            number, held, months, rows = number + 1, None, [], 0
        months, rows = [*months, month], rows + count
        chunks[month] = pool.submit(inheritable_thread_target(spark)(write), month, number,
                                    not full, held, months, rows)
        full = rows * row_bytes >= FULL * target_bytes
    return chunks


def is_small(chunk: Chunk, target_bytes: int) -> bool:
    return chunk.files.size < target_bytes / 2


def append_well_sized(spark: SparkSession, chunk: Chunk, table: str, load: str) -> None:
    """Make the chunk written for ``load`` part of the table, in one step."""
    if f"/load={load}-" not in chunk.location:
        raise ValueError(f"{chunk.location} was not written for load {load}")
    part = f"PARTITION (chunk = {chunk.number})"
    spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{chunk.location}'" if chunk.replaces
              else f"ALTER TABLE {table} ADD {part} LOCATION '{chunk.location}'")
    spark.catalog.refreshTable(table.replace("`", ""))


def feed_row_bytes(spark: SparkSession, table: str, staged: str, rows: int) -> float:
    """Size of a staged row, as the table's first backfill measured it."""
    known = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if ROW_BYTES not in known:
        known[ROW_BYTES] = str(folder_bytes(spark, staged) / max(1, rows))
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{ROW_BYTES}' = '{known[ROW_BYTES]}')")
    return float(known[ROW_BYTES])


def backfill_transactions(spark: SparkSession, start: DataFrame, feed: DataFrame, namespace: str,
                          run_ts=None, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Append the feed's valid rows to the transaction table, one load per month of arrival.

    The table, ``inventory_transaction`` in ``namespace``, begins with the rows of ``start``.
    Invalid rows go to ``backfill_rejected`` with the rules they break.  Returns the report
    table: one row per month with what it appended and the table's files afterwards.  A run
    after a stop goes on with the first month that isn't in the report.
    """
    table, report, rejected = (qualified(namespace, name) for name in (
        "inventory_transaction", "backfill_report", "backfill_rejected"))
    columns = schemas.INVENTORY_TRANSACTION
    create_partitioned_table(spark, table, ddl_columns(columns) + ", chunk int", "chunk")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {report} ({REPORT}) USING parquet "
              f"LOCATION '{fresh_path(spark, 'backfill-report')}'")
    with ThreadPoolExecutor(1) as pool:
        started = last_chunk(spark, table) or pool.submit(
            inheritable_thread_target(spark)(write_chunk), spark, start.select(*columns.names),
            START, 0, False, target_bytes)
        labelled = label_contract(feed).withColumn("load_month", utc_month("received_at"))
        if not spark.catalog.tableExists(rejected.replace("`", "")):
            (labelled.where(~F.col("is_valid")).write.format("parquet")
             .option("path", fresh_path(spark, "backfill-rejected")).saveAsTable(rejected))
        folder = fresh_path(spark, "backfill")
        valid = conform_transactions(labelled.where("is_valid"), run_ts, keep=["load_month"])
        valid.hint("rebalance", "load_month").write.partitionBy("load_month").parquet(folder)
        if isinstance(started, Future):
            append_well_sized(spark, started.result(), table, START)
    staged = spark.read.schema(valid.schema).parquet(folder)
    loads = dict(staged.groupBy("load_month").count().collect())
    months = {row.load_month for row in spark.table(rejected).select("load_month").distinct()
              .collect()} | set(loads)
    row_bytes = feed_row_bytes(spark, table, folder, sum(loads.values()))

    number, location = last_chunk(spark, table)
    earlier = file_report(spark.table(table).where(F.col("chunk") != number), target_bytes)
    last = Chunk(number, location, False, file_report(
        spark.read.schema(columns).parquet(location), target_bytes))
    done = {row.load_month for row in spark.table(report).collect()}
    ahead: dict[str, Future[Chunk]] = {}
    pool = ThreadPoolExecutor(LOADS_AT_ONCE)
    try:
        for month in sorted(months - done):
            # A run that stopped between a load and its report left the load in the table.
            if month in loads and f"/load={month}-" not in last.location:
                chunk = ahead[month].result() if ahead else None
                if chunk is None or is_small(last, target_bytes) and not chunk.replaces:
                    for later in ahead.values():
                        later.cancel()
                    coming = sorted(load for load in loads.items() if load[0] >= month)
                    ahead = write_ahead(pool, staged, coming, last, target_bytes, row_bytes)
                    chunk = ahead[month].result()
                append_well_sized(spark, chunk, table, month)
                if not chunk.replaces:
                    earlier = Files(*map(sum, zip(earlier, last.files)))
                last = chunk
            after = Files(*map(sum, zip(earlier, last.files)))
            spark.createDataFrame([(month, loads.get(month, 0), *after[1:])], REPORT).coalesce(1) \
                .write.insertInto(report)
    finally:
        pool.shutdown(cancel_futures=True)
    return spark.table(report)


def backfill_transactions_job(spark: SparkSession, data_dir: str,
                              run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Backfill a new transaction table from the feed and report on each month's load."""
    return backfill_transactions(
        spark, read_table(spark, data_dir, "stock_txn"),
        txn_feed(spark, table_path(data_dir, "txn_feed")), fresh_namespace(spark, "backfill"),
        run_ts)
