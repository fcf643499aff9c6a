"""Streaming jobs over landing folders built here: restarts and replays add nothing twice."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from stockledger import schemas
from stockledger.session import fresh_namespace, fresh_path
from stockledger.sources.tables import create_table, qualified
from stockledger.streaming import feeds as jobs, matching

T = dt.datetime(2024, 5, 1, 8, 0)


def _feed(spark, rows):
    full = [(tid, inv, "000000000001", "SKU-1", "item", q, D(p) if p is not None else None,
             T + dt.timedelta(hours=h), ttype, "WMS_CORE", None, batch,
             T + dt.timedelta(hours=h + 1)) for tid, inv, q, p, h, ttype, batch in rows]
    return spark.createDataFrame(full, schemas.TXN_FEED)


def _land(df, folder):
    df.write.mode("append").partitionBy("batch_id").parquet(folder)


ROUND1 = [("T1", "I1", 5, "2.00", 0, "INBOUND", 1), ("T1", "I1", 6, "2.00", 0, "INBOUND", 1),
          ("T2", "I1", None, "1.00", 1, " inbound", 1), ("T3", None, 1, "1.00", 2, "OUT", 1)]
ROUND2 = [("T1", "I1", 9, "9.00", 3, "INBOUND", 2), ("T4", "I2", 2, "3.50", 50, "INBOUND", 2),
          (None, "I2", 1, "1.00", 4, "INBOUND", 2)]


def test_incremental_load_restarts_without_repeats(spark):
    ns = fresh_namespace(spark, "s")
    table = qualified(ns, "txn")
    create_table(spark, table, schemas.INVENTORY_TRANSACTION)
    landing, ckpt = fresh_path(spark, "land"), fresh_path(spark, "ckpt")
    quarantine = qualified(ns, "quarantine")
    for rows in (ROUND1, ROUND2, []):
        if rows:
            _land(_feed(spark, rows), landing)
        jobs.incremental_transaction_load(spark, landing, table, ckpt, quarantine,
                                          T).awaitTermination()
    got = {r.transaction_id: r.quantity for r in spark.table(table).collect()}
    # T1's earliest valid row is the least of the two batch-1 rows; T2 has no quantity.
    assert got == {"T1": 5, "T4": 2}
    assert spark.table(quarantine).count() == 3


def test_incremental_load_keeps_the_earliest_row_in_any_order(spark):
    ns = fresh_namespace(spark, "s")
    table = qualified(ns, "txn")
    create_table(spark, table, schemas.INVENTORY_TRANSACTION)
    held = ("T4", "I2", "u", "s", None, 7, D(1), D(7), T, "INBOUND", T, T, "x", "x")
    spark.createDataFrame([held], schemas.INVENTORY_TRANSACTION).write.insertInto(table)
    landing, ckpt = fresh_path(spark, "land"), fresh_path(spark, "ckpt")
    for rows in (ROUND2, ROUND1):  # the later rows land first
        _land(_feed(spark, rows), landing)
        jobs.incremental_transaction_load(spark, landing, table, ckpt, qualified(ns, "q"),
                                          T).awaitTermination()
    got = sorted((r.transaction_id, r.quantity) for r in spark.table(table).collect())
    assert got == [("T1", 5), ("T4", 7)]


def test_incremental_load_with_too_many_ids_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(jobs, "BROADCAST_KEYS_MAX", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ns = fresh_namespace(spark, "s")
    table = qualified(ns, "txn")
    landing, ckpt = fresh_path(spark, "land"), fresh_path(spark, "ckpt")
    create_table(spark, table, schemas.INVENTORY_TRANSACTION)
    try:
        for batch, first, last in ((2, 0, 300), (1, 200, 500), (3, 400, 600)):
            _land(_feed(spark, [(f"T{i}", "I1", batch, "1.00", batch, "INBOUND", batch)
                                for i in range(first, last)]), landing)
            jobs.incremental_transaction_load(spark, landing, table, ckpt, qualified(ns, "q"),
                                              T).awaitTermination()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    got = {r.transaction_id: r.quantity for r in spark.table(table).collect()}
    assert spark.table(table).count() == 600
    assert got == {f"T{i}": 2 if i < 200 else 1 if i < 500 else 3 for i in range(600)}


def test_transactions_wait_for_their_header(spark):
    ns = fresh_namespace(spark, "s")
    out, known, waiting = (qualified(ns, t) for t in ("matched", "known", "waiting"))
    stock = spark.createDataFrame(
        [("I1", "OLD", "2024-05", 2024, 5, 2, T, T, "x", "x")], schemas.INVENTORY_HEADER)
    txns, headers, ckpt = (fresh_path(spark, n) for n in ("txns", "headers", "ckpt"))

    def arrive(transactions, header_rows, batch):
        _land(_feed(spark, [(*t, 1, "1.00", hour, "INBOUND", batch) for *t, hour in transactions]),
              txns)
        _land(spark.createDataFrame(
            [(i, place, None, None, None, None, None, None, batch, T + dt.timedelta(hours=hour))
             for i, place, hour in header_rows], schemas.HEADER_FEED), headers)
        matching.match_headers(spark, txns, headers, stock, out, known, waiting,
                               ckpt).awaitTermination()
        pending = matching.pending_transactions(spark, waiting, known).collect()
        return (sorted((r.transaction_id, r.location_id, r.matched_at) for r in
                       spark.table(out).collect()), sorted(r.transaction_id for r in pending))

    at = [T + dt.timedelta(hours=h) for h in range(12)]
    first = [("A", "OLD", at[2])]
    assert arrive([("A", "I1", 1), ("B", "I2", 1), ("B", "I2", 1), ("C", None, 1)],
                  [("I1", "NEW", 1)], 1) == (first, ["B", "B", "C"])
    second = first + [("B", "L2", at[5])] * 2
    assert arrive([], [("I2", "L2", 5), ("I2", "L9", 6), ("I3", None, 1)], 2) == (second, ["C"])
    third = sorted(second + [("D", "L2", at[10]), ("E", None, at[8])], key=str)
    assert arrive([("D", "I2", 9), ("E", "I3", 7), ("F", "I4", 7)],
                  [("I2", "L3", 1)], 3) == (third, ["C", "F"])


def test_dedupe_stream_emits_each_id_once(spark):
    ns = fresh_namespace(spark, "s")
    out = qualified(ns, "once")
    create_table(spark, out, schemas.TXN_FEED)
    landing, ckpt = fresh_path(spark, "land"), fresh_path(spark, "ckpt")
    for rows in (ROUND1, ROUND2):
        _land(_feed(spark, rows), landing)
        jobs.dedupe_transactions(spark, landing, out, ckpt).awaitTermination()
    got = Counter(r.transaction_id for r in spark.table(out).collect())
    assert got == {"T1": 1, "T2": 1, "T3": 1, "T4": 1}


def test_dedupe_stream_does_not_cache_large_micro_batches(spark, monkeypatch):
    ns = fresh_namespace(spark, "s")
    out = qualified(ns, "once")
    create_table(spark, out, schemas.TXN_FEED)
    landing, ckpt, cached = fresh_path(spark, "land"), fresh_path(spark, "ckpt"), []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *a: cached.append(df) or persist(df, *a))
    monkeypatch.setattr(jobs, "BROADCAST_KEYS_MAX", 1)
    for rows in (ROUND1, ROUND2):
        _land(_feed(spark, rows), landing)
        jobs.dedupe_transactions(spark, landing, out, ckpt).awaitTermination()
    assert sorted(r.transaction_id for r in spark.table(out).collect()) == ["T1", "T2", "T3", "T4"]
    assert not cached


def test_daily_movement_stream_merges_updates(spark):
    ns = fresh_namespace(spark, "s")
    table = qualified(ns, "movement")
    landing, root, ckpt = (fresh_path(spark, n) for n in ("land", "root", "ckpt"))
    for rows in (ROUND1, ROUND2):
        _land(_feed(spark, rows), landing)
        jobs.streaming_daily_movement(spark, landing, table, root, ckpt).awaitTermination()
    got = {(r.txn_day.isoformat(), r.transaction_type): (r.rows, r.quantity_sum)
           for r in spark.table(table).collect()}
    assert got[("2024-05-01", "INBOUND")] == (5, 5 + 6 + 9 + 1)
    assert got[("2024-05-03", "INBOUND")] == (1, 2)
    assert got[("2024-05-01", "OUT")] == (1, 1)


def test_header_upsert_keeps_latest(spark):
    rows1 = [("H1", "L1", "2024-01", 2024, 1, 1, "X", None, 1, T),
             ("H1", "L2", "2024-01", 2024, 1, 1, "X", None, 1, T + dt.timedelta(hours=1))]
    rows2 = [("H1", "L3", "2024-02", 2024, 2, 1, "X", None, 2, T + dt.timedelta(days=1)),
             ("H2", None, None, None, None, None, None, None, 2, T)]
    ns = fresh_namespace(spark, "s")
    table, state = qualified(ns, "h"), qualified(ns, "state")
    landing, root, ckpt = (fresh_path(spark, n) for n in ("land", "root", "ckpt"))
    for rows in (rows1, rows2):
        _land(spark.createDataFrame(rows, schemas.HEADER_FEED), landing)
        jobs.header_upsert(spark, landing, table, state, root, ckpt).awaitTermination()
    got = {r.inventory_id: (r.location_id, r.created_date, r.updated_date)
           for r in spark.table(table).collect()}
    assert got == {"H1": ("L3", T, T + dt.timedelta(days=1)), "H2": (None, T, T)}


def test_merge_groups_is_idempotent_per_epoch(spark):
    ns = fresh_namespace(spark, "s")
    table, root = qualified(ns, "agg"), fresh_path(spark, "root")
    up1 = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    jobs.merge_groups(spark, up1, table, ["k"], root, 0)
    up2 = spark.createDataFrame([(None, 5)], "k string, v int")
    jobs.merge_groups(spark, up2, table, ["k"], root, 1)
    jobs.merge_groups(spark, up2, table, ["k"], root, 1)
    assert sorted(spark.table(table).collect(), key=lambda r: str(r.k)) == \
        sorted([("a", 1), (None, 5)], key=lambda r: str(r[0]))
    assert spark.table(table).where(F.col("k").isNull()).count() == 1


def test_windowed_value_closes_windows_and_drops_late_rows(spark):
    hour = dt.timedelta(hours=1)

    def rows(*events):
        return [(f"T{i}{inv}{h}", inv, q, "1.00", h, "INBOUND", batch)
                for i, (inv, h, q, batch) in enumerate(events)]

    landing, out, ckpt = (fresh_path(spark, n) for n in ("land", "out", "ckpt"))
    rounds = [rows(("I1", 0.5, 1, 1), ("I1", 1.5, 2, 1), ("I2", 1.5, 3, 1)),
              rows(("I1", 100, 4, 2), ("I2", 0.7, 5, 2)),
              rows(("I1", 0.2, 6, 3))]
    for r in rounds:
        _land(_feed(spark, r), landing)
        jobs.windowed_value(spark, landing, out, ckpt).awaitTermination()
    got = {(r.window_start, r.inventory_id): (r.rows, r.value_sum)
           for r in spark.read.parquet(out).collect()}
    # The row 100 hours on moves the 48-hour watermark past the first two hours; the
    # row at 0.2 hours arrives after that and is dropped; the 100-hour window stays open.
    assert got == {(T, "I1"): (1, D("1.00")), (T, "I2"): (1, D("5.00")),
                   (T + hour, "I1"): (1, D("2.00")), (T + hour, "I2"): (1, D("3.00"))}
