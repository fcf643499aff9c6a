"""The monthly backfill on rows built here: file sizes, and going on after a stop."""

import datetime as dt
import threading
from decimal import Decimal as D

import pytest

from stockledger import schemas
from stockledger.plans import backfill
from stockledger.session import fresh_namespace

T = dt.datetime(2024, 1, 31, 23)


def inputs(spark):
    start = [(f"S{i}", "I", "u", "s", None, 1, D(1), D(1), T, "IN", T, T, "x", "x")
             for i in range(500)]
    feed = [(f"F{i}", "I", "u", "s", None, None if i % 9 == 0 else i, D(2), T, "IN", None, None,
             i, T + dt.timedelta(days=i // 40)) for i in range(4000)]
    feed += [(None, "I", "u", "s", None, 1, D(2), T, "IN", None, None, 1,
              dt.datetime(2025, 1, 1))]  # a month without valid rows
    return (spark.createDataFrame(start, schemas.INVENTORY_TRANSACTION),
            spark.createDataFrame(feed, schemas.TXN_FEED))


def test_backfill_goes_on_after_a_stop_with_well_sized_files(spark, monkeypatch):
    start, feed = inputs(spark)
    real, loads = backfill.append_well_sized, []

    def stopping(session, rows, table, load, *sizes):
        real(session, rows, table, load, *sizes)
        loads.append(load)
        if loads.count("2024-03") == 1 and load == "2024-03":
            raise RuntimeError("stopped after the load, before its report")

    monkeypatch.setattr(backfill, "append_well_sized", stopping)
    ns = fresh_namespace(spark, "backfill")
    with pytest.raises(RuntimeError):
        backfill.backfill_transactions(spark, start, feed, ns, T, 12_000)
    report = sorted(backfill.backfill_transactions(spark, start, feed, ns, T, 12_000).collect())
    monkeypatch.undo()
    whole = fresh_namespace(spark, "backfill")
    assert report == sorted(backfill.backfill_transactions(
        spark, start, feed, whole, T, 12_000).collect())
    assert [r.load_month for r in report] == ["2024-01", "2024-02", "2024-03", "2024-04",
                                              "2024-05", "2025-01"]
    assert all(r.small_files <= 1 for r in report) and report[-1].file_count > 2
    rows = 500
    for r in report:
        rows += r.rows_appended
        assert r.table_rows == rows
    assert report[-1].rows_appended == 0
    ids = [r.transaction_id for r in spark.table(f"{ns}.inventory_transaction").collect()]
    assert sorted(ids) == sorted([f"S{i}" for i in range(500)]
                                 + [f"F{i}" for i in range(4000) if i % 9])
    assert spark.table(f"{ns}.backfill_rejected").count() == 4001 - (len(ids) - 500)


def test_backfill_writes_loads_side_by_side_and_joins_files_smaller_than_expected(
        spark, monkeypatch):
    start, feed = inputs(spark)
    real, both = backfill.write_chunk, threading.Barrier(2, timeout=60)
    writes = []

    def waiting(session, rows, load, *sizes):
        writes.append(load)
        if load != backfill.START and writes.count(load) == 1:
            both.wait()  # breaks unless the other month is written at the same time
        return real(session, rows, load, *sizes)

    monkeypatch.setattr(backfill, "write_chunk", waiting)
    monkeypatch.setattr(backfill, "feed_row_bytes", lambda *_: 1e6)  # files seem full, but aren't
    feed = feed.where("received_at < '2024-03-01'")
    report = backfill.backfill_transactions(
        spark, start, feed, fresh_namespace(spark, "backfill"), T).collect()
    assert sorted((r.load_month, r.file_count, r.small_files) for r in report) == [
        ("2024-01", 1, 1), ("2024-02", 1, 1)]
    assert max(r.table_rows for r in report) == 500 + feed.where("quantity is not null").count()
