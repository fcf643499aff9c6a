"""Keys over time: first-loaded rows, header version history and merges.

"First" and "latest" rows are picked with ``min``/``max`` over a struct whose
fields are the ordering columns followed by the whole row, which makes the
pick deterministic (ties go to the least or greatest row, NULLs first) and
lets repeated rows collapse in the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockledger.functions.numeric import line_value
from stockledger.schemas import HEADER_VALUES, TXN_BUSINESS


def _pick(df: DataFrame, key: str, order: list[str], how: str, extra_aggs=()) -> DataFrame:
    row = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order + df.columns)])
    agg = F.min(row) if how == "first" else F.max(row)
    picked = df.groupBy(key).agg(agg.alias("__row"), *extra_aggs)
    offset = len(order)
    extra = [c for c in picked.columns if c not in (key, "__row")]
    # The key comes from the grouping column itself, so the result keeps the
    # aggregation's hash partitioning on it and a later join on the key
    # needs no new shuffle.
    cols = [F.col(key) if c == key else F.col(f"__row.k{offset + i}").alias(c)
            for i, c in enumerate(df.columns)]
    return picked.select(*cols, *extra)


def first_per_key(df: DataFrame, key: str, order: list[str], extra_aggs=()) -> DataFrame:
    """Per non-NULL key, the row least by ``order`` then by all columns."""
    return _pick(df.where(F.col(key).isNotNull()), key, order, "first", extra_aggs)


def latest_per_key(df: DataFrame, key: str, order: list[str], extra_aggs=()) -> DataFrame:
    """Per non-NULL key, the row greatest by ``order`` then by all columns."""
    return _pick(df.where(F.col(key).isNotNull()), key, order, "latest", extra_aggs)


def first_loaded_transactions(txn: DataFrame) -> DataFrame:
    """One row per transaction id: the earliest created, as the table stores it."""
    return first_per_key(txn, "transaction_id", ["created_date"])


def first_loaded_headers(header: DataFrame) -> DataFrame:
    """One row per header id: the earliest created."""
    return first_per_key(header, "inventory_id", ["created_date"])


def _values_equal(a: list[Column], b: list[Column]) -> Column:
    cond = F.lit(True)
    for x, y in zip(a, b):
        cond = cond & x.eqNullSafe(y)
    return cond


def version_history(df: DataFrame, key: str, values: list[str], order: list[str],
                    time_col: str) -> DataFrame:
    """One row per run of equal ``values`` per ``key``, with its validity interval.

    Rows are ordered per key by ``order`` then ``values`` (NULLs first);
    consecutive rows with equal values (NULL equal to NULL) form one version,
    valid from its first row's ``time_col`` until the next version starts.
    A key has a handful of rows (one per send), so each window is small.
    """
    sort = [F.col(c).asc_nulls_first() for c in order + values]
    w = Window.partitionBy(key).orderBy(*sort)
    prev = [F.lag(c).over(w) for c in values]
    starts = (df.where(F.col(key).isNotNull())
              .select(key, *values, *[c for c in order if c not in values])
              .withColumn("__n", F.row_number().over(w))
              .withColumn("__new", (F.col("__n") == 1)
                          | ~_values_equal([F.col(c) for c in values], prev))
              .where(F.col("__new")))
    wv = Window.partitionBy(key).orderBy("__n")
    versions = (starts
                .withColumn("version_no", F.row_number().over(wv).cast("int"))
                .withColumn("valid_to", F.lead(time_col).over(wv))
                .withColumn("is_current", F.lead("__n").over(wv).isNull()))
    return versions.select(key, "version_no", *values, F.col(time_col).alias("valid_from"),
                           "valid_to", "is_current")


def header_versions(headers: DataFrame) -> DataFrame:
    """Slowly changing history of each header id (received_at, then batch_id order)."""
    return version_history(headers, "inventory_id", HEADER_VALUES,
                           ["received_at", "batch_id"], "received_at")


def merge_transactions(target: DataFrame, valid_feed: DataFrame, run_ts: Column,
                       actor: str = "etl_process") -> DataFrame:
    """Upsert the latest valid feed row of each id into the transaction table.

    Ids with feed rows take the latest feed row's business values (greatest
    received_at, then batch_id, then row) with a recomputed line value and a
    new update stamp, keeping the creation stamp of their earliest target
    row; new ids are created now.  Other ids keep their earliest-created
    target row, which also removes repeated appends.
    """
    latest = latest_per_key(valid_feed, "transaction_id", ["received_at", "batch_id"])
    latest = latest.select(*[F.col(c).alias(f"n_{c}") for c in TXN_BUSINESS])
    first = first_loaded_transactions(target)
    merged = first.join(latest, first.transaction_id == latest.n_transaction_id, "full")
    has_new = F.col("n_transaction_id").isNotNull()
    out = {}
    for c in TXN_BUSINESS:
        out[c] = F.when(has_new, F.col(f"n_{c}")).otherwise(F.col(c))
    total = F.when(has_new, line_value("n_quantity", "n_unit_price")).otherwise(F.col("total_value"))
    return merged.select(
        *[out[c].alias(c) for c in TXN_BUSINESS[:7]], total.alias("total_value"),
        out["transaction_date"].alias("transaction_date"),
        out["transaction_type"].alias("transaction_type"),
        F.coalesce(F.col("created_date"), run_ts).alias("created_date"),
        F.when(has_new, run_ts).otherwise(F.col("updated_date")).alias("updated_date"),
        F.coalesce(F.col("created_by"), F.lit(actor)).alias("created_by"),
        F.when(has_new, F.lit(actor)).otherwise(F.col("updated_by")).alias("updated_by"))


def merge_latest_headers(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of header feed rows into the per-id header state.

    State rows carry the chosen row's ``received_at`` and ``batch_id`` (the
    ordering key) and the id's first ``received_at``.  Folding is a max/min
    per id, so replaying a batch leaves the state unchanged.
    """
    rows = (batch.where(F.col("inventory_id").isNotNull())
            .select("inventory_id", *HEADER_VALUES, "received_at", "batch_id",
                    F.col("received_at").alias("first_received_at")))
    if state is not None:
        rows = rows.unionByName(state)
    order = ["received_at", "batch_id"] + HEADER_VALUES
    row = F.struct(*[F.col(c).alias(c) for c in order])
    return (rows.groupBy("inventory_id")
            .agg(F.max(row).alias("__row"), F.min("first_received_at").alias("first_received_at"))
            .select("inventory_id", *[F.col(f"__row.{c}").alias(c) for c in HEADER_VALUES],
                    F.col("__row.received_at").alias("received_at"),
                    F.col("__row.batch_id").alias("batch_id"), "first_received_at"))


def header_table_from_state(state: DataFrame, actor: str = "etl_process") -> DataFrame:
    """The 10-column header table view of a header state."""
    return state.select("inventory_id", *HEADER_VALUES,
                        F.col("first_received_at").alias("created_date"),
                        F.col("received_at").alias("updated_date"),
                        F.lit(actor).alias("created_by"), F.lit(actor).alias("updated_by"))
