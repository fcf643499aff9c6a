"""Load jobs on the small fixture: the daily load, v2 evolution, upsert and dedupe."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from stockledger import schemas
from stockledger.operators.conform import conform_headers, conform_transactions
from stockledger.plans.loads import (dedupe_transaction_table, evolve_and_load, inventory_load,
                                     upsert_transactions)
from stockledger.session import fresh_namespace
from stockledger.sources.tables import qualified

RUN = dt.datetime(2024, 6, 1, 6, 0)
SEED_TS = dt.datetime(2024, 1, 1, 0, 0)


def _src_headers(spark, ids):
    return spark.createDataFrame(
        [(f"INV-2024-00{n}", f"LOC-00{n}", f"2024-0{n}", 2024, n, (n - 1) // 3 + 1, "LEGACY", "{}")
         for n in ids], schemas.SOURCE_HEADER)


def _src_txns(spark, rows, when):
    return spark.createDataFrame(
        [(t, f"INV-2024-00{h}", f"{h:012d}", f"SKU-{t}", "item", q, D(p), when, "INBOUND",
          "LEGACY", None) for t, h, q, p in rows], schemas.SOURCE_TRANSACTION)


SEED_TXNS = [("TXN-001", 1, 100, "25.99"), ("TXN-002", 1, 50, "15.50"),
             ("TXN-003", 2, 75, "35.75"), ("TXN-004", 3, 200, "12.25")]
BATCH_TXNS = [("TXN-005", 4, 150, "22.50"), ("TXN-006", 4, 80, "18.75"),
              ("TXN-007", 5, 120, "28.99")]


def _seeded_namespace(spark):
    ns = fresh_namespace(spark, "load")
    conform_headers(_src_headers(spark, [1, 2, 3]), SEED_TS, "system") \
        .write.saveAsTable(qualified(ns, "inventory_header"))
    conform_transactions(_src_txns(spark, SEED_TXNS, dt.datetime(2024, 1, 15, 9)), SEED_TS,
                         "system").write.saveAsTable(qualified(ns, "inventory_transaction"))
    return ns


def test_inventory_load_golden(spark):
    ns = _seeded_namespace(spark)
    r = inventory_load(spark, _src_headers(spark, [4, 5]),
                       _src_txns(spark, BATCH_TXNS, RUN), ns, RUN).first()
    assert (r.status, r.records_processed, r.records_written, r.records_rejected) == \
        ("SUCCESS", 12, 5, 0)
    summary = [tuple(x) for x in spark.table(qualified(ns, "fiscal_summary"))
               .orderBy("fiscal_year", "fiscal_quarter", "fiscal_month").collect()]
    assert summary[3] == (2024, 2, 4, 1, 2, D("4875.00"), D("20.625000"))
    assert {x.issue_count for x in spark.table(qualified(ns, "quality_report")).collect()} == {0}
    joined = spark.table(qualified(ns, "inventory_transaction")).join(
        spark.table(qualified(ns, "inventory_header")), "inventory_id")
    assert joined.count() == 7


def test_inventory_load_rejects_before_writing(spark):
    ns = _seeded_namespace(spark)
    bad = _src_txns(spark, [("TXN-008", 4, 2_000_000_000, "99999999.99")], RUN) \
        .unionByName(_src_txns(spark, BATCH_TXNS, RUN).withColumn("upc", F.lit(None)))
    r = inventory_load(spark, _src_headers(spark, [4]), bad, ns, RUN).first()
    assert (r.records_written, r.records_rejected) == (1, 4)
    rules = {x.transaction_id: list(x.broken_rules) for x in
             spark.table(qualified(ns, "transaction_quarantine")).collect()}
    assert rules["TXN-008"] == ["total_value_null"]
    assert rules["TXN-005"] == ["upc_null"]


def test_evolve_widens_and_converts(spark):
    ns = _seeded_namespace(spark)
    table = qualified(ns, "inventory_transaction")
    v2 = spark.createDataFrame(
        [("V1", "INV-2024-001", "u", "s", None, 3, D("1.2350"), RUN, "IN", None, None, "EA", None,
          None, 1, RUN),
         ("V2", "INV-2024-001", "u", "s", None, 3_000_000_000, D("1.0000"), RUN, "IN", None, None,
          "CS", "L1", dt.date(2025, 1, 1), 1, RUN)], schemas.TXN_FEED_V2)
    out = {r.transaction_id: r for r in evolve_and_load(spark, v2, table, ns, RUN).collect()}
    assert set(out) == {"V1"} and out["V1"].unit_price == D("1.24")
    assert out["V1"].total_value == D("3.72")
    old = spark.table(table).where("transaction_id = 'TXN-001'").first()
    assert old.uom is None and spark.table(table).count() == 5


def test_upsert_and_dedupe(spark):
    ns = _seeded_namespace(spark)
    table = qualified(ns, "inventory_transaction")
    target = spark.table(table).unionByName(
        spark.table(table).where("transaction_id = 'TXN-001'")
        .withColumn("created_date", F.lit(RUN)))
    target = target.checkpoint()
    feed_rows = [("TXN-002", "INV-2024-001", "u", "s", "x", 60, D("15.50"), RUN, "INBOUND", None,
                  None, 7, RUN),
                 ("TXN-002", "INV-2024-001", "u", "s", "x", 55, D("15.50"), RUN, "INBOUND", None,
                  None, 6, RUN),
                 ("TXN-009", "INV-2024-003", "u", "s", None, 1, D("2.00"), RUN, "INBOUND", None,
                  None, 7, RUN),
                 ("TXN-010", None, "u", "s", None, 1, D("2.00"), RUN, "INBOUND", None, None, 7, RUN)]
    feed = spark.createDataFrame(feed_rows, schemas.TXN_FEED)
    merged_table = qualified(ns, "merged")
    merged = {r.transaction_id: r for r in
              upsert_transactions(spark, target, feed, merged_table, ns, RUN).collect()}
    assert set(merged) == {"TXN-001", "TXN-002", "TXN-003", "TXN-004", "TXN-009"}
    assert merged["TXN-002"].quantity == 60 and merged["TXN-002"].created_date == SEED_TS
    assert merged["TXN-002"].updated_date == RUN and merged["TXN-009"].created_date == RUN
    assert merged["TXN-001"].created_date == SEED_TS
    deduped = dedupe_transaction_table(spark, merged_table)
    assert deduped.count() == 5
