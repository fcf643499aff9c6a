"""Stock valuation, outbound cost and the ledger against plain versions on rows built here."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from stockledger import schemas
from stockledger.operators import ledger, valuation

DAY = dt.datetime(2024, 2, 1, 23, 30)


def transactions(spark, rows):
    return spark.createDataFrame(
        rows, "transaction_id string, inventory_id string, sku string, quantity int, "
              "unit_price decimal(10,2), total_value decimal(12,2), transaction_date timestamp, "
              "transaction_type string")


def test_stock_is_counted_back_from_the_latest_receipts(spark):
    draw = random.Random(2)
    rows = [(f"T{i:03d}", draw.choice("HHHAB"), draw.choice("xy"), draw.choice((5, 3, 0, -2)),
             D(i), D(1), DAY + dt.timedelta(hours=draw.randrange(200)),
             draw.choice((" outbound", "INBOUND", "RETURN"))) for i in range(400)]
    as_of = dt.date(2024, 2, 8)
    headers = spark.createDataFrame([("H", "L1"), ("A", "L1"), ("B", "L2")],
                                    "inventory_id string, location_id string")
    got = {r.transaction_id: (r.remaining_quantity, r.age_days) for r in
           valuation.fifo_stock_valuation(headers, transactions(spark, rows), as_of).collect()}
    items, want = defaultdict(list), {}
    for tid, inv, sku, q, _, _, at, kind in rows:
        if at.date() <= as_of:
            moved = -q if kind == " outbound" else q
            items["L2" if inv == "B" else "L1", sku].append((at, tid, moved))
    for moves in items.values():
        open_ = sum(m for _, _, m in moves)
        for at, tid, moved in sorted(moves, reverse=True):
            if moved > 0 and open_ > 0:
                want[tid] = (min(moved, open_), (as_of - at.date()).days)
                open_ -= moved
    assert got == want and len(want) > 20


def test_cost_is_the_version_held_at_the_time(spark):
    items = spark.createDataFrame(
        [("a-1", "1.005", DAY), ("A-1 ", "$2", DAY + dt.timedelta(days=40)),
         ("A-1", "3", DAY + dt.timedelta(days=40)), ("A-1", "n/a", DAY + dt.timedelta(days=80)),
         ("B", "1e12345678901", DAY)], "sku string, unit_cost string, updated_at timestamp")
    rows = [(f"T{i}", "H", sku, 10, D(5), D(50), DAY + dt.timedelta(days=days), "outbound ")
            for i, (sku, days) in enumerate(
                [("A-1", -1), ("A-1", 0), ("a-1", 39), ("A-1", 40), ("A-1", 90), ("B", 1),
                 ("C", 1)])]
    got = {(r.sku, r.txn_month): (r.transaction_count, r.uncosted_count, r.costed_value,
                                  r.total_cost, r.margin)
           for r in valuation.outbound_margin(transactions(spark, rows), items).collect()}
    # 1.005 rounds to 1.01; of the two versions of day 40 the one stored as "A-1 " is greater.
    assert got == {
        ("A-1", "2024-01"): (1, 1, None, None, None),
        ("A-1", "2024-02"): (1, 0, D(50), D("10.10"), D("39.90")),
        ("A-1", "2024-03"): (2, 0, D(100), D("30.10"), D("69.90")),
        ("A-1", "2024-05"): (1, 1, None, None, None),
        ("B", "2024-02"): (1, 1, None, None, None),
        ("C", "2024-02"): (1, 1, None, None, None)}


def feed_rows(spark, seed, count):
    draw = random.Random(seed)
    return [(f"T{draw.randrange(30)}", "I", "u", "s", None, draw.choice((1, 2, -4, None)),
             D(draw.randrange(5)), DAY + dt.timedelta(days=draw.randrange(90)), "INBOUND", None,
             None, i // 10, DAY + dt.timedelta(days=i // 2)) for i in range(count)]


def totals(spark, rows):
    entries = ledger.ledger_entries(spark.createDataFrame(rows, schemas.TXN_FEED))
    return {(r.posting_month, r.transaction_month): (r.quantity, r.value)
            for r in ledger.posted_totals(entries).collect()}


def test_closed_months_never_change_and_months_add_up(spark):
    rows = feed_rows(spark, 1, 240)
    every = totals(spark, rows + rows[40:60])  # repeated rows change nothing
    assert every == totals(spark, rows)
    cut = 150
    before = totals(spark, rows[:cut])
    closed = (rows[cut][12] - ledger.GRACE).strftime("%Y-%m")
    assert {k: v for k, v in before.items() if k[0] < closed} == \
        {k: v for k, v in every.items() if k[0] < closed}
    latest = {r[0]: r for r in sorted(rows, key=lambda r: (r[12], r[11], r[0], r[5] or 0, r[6]))
              if r[5] is not None}
    want, got = defaultdict(int), defaultdict(int)
    for r in latest.values():
        want[r[7].strftime("%Y-%m")] += r[5]
    for (_, month), (quantity, _) in every.items():
        got[month] += quantity
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in want.items() if v}


def test_no_rows_give_no_rows(spark):
    none = transactions(spark, []).where(F.lit(False))
    headers = spark.createDataFrame([], "inventory_id string, location_id string")
    assert valuation.fifo_stock_valuation(headers, none, None).count() == 0
    assert totals(spark, []) == {}
