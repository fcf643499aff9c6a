"""What changed a fiscal month since its publication, and lots near their expiry."""

import datetime as dt
from decimal import Decimal as D

from stockledger import schemas
from stockledger.operators.lots import expiring_lots
from stockledger.operators.restatement import (fiscal_restatement, header_months,
                                               transaction_versions)

GRACE = dt.timedelta(hours=72)
STORED_AT = dt.datetime(2024, 1, 1)


def day(month, day_of_month, hour=0):
    return dt.datetime(2025, month, day_of_month, hour, tzinfo=dt.timezone.utc)


def sale(spark, *rows):
    return spark.createDataFrame(
        [(t, i, "1", "S", None, q, D("2.00"), day(1, 5), "OUTBOUND", None, None, n, at)
         for n, (t, i, q, at) in enumerate(rows)], schemas.TXN_FEED)


def sent(spark, *rows):
    return spark.createDataFrame([(i, "L", None, 2025, m, 1, None, None, n, at)
                                  for n, (i, m, at) in enumerate(rows)], schemas.HEADER_FEED)


def stored(spark, *rows):
    return spark.createDataFrame([(i, "L", "p", 2025, m, 1, STORED_AT, STORED_AT, "a", "a")
                                  for i, m in rows], schemas.INVENTORY_HEADER)


def restated(spark, feed, headers, known):
    result = fiscal_restatement(transaction_versions(feed),
                                header_months(headers, known, GRACE))
    return {r.fiscal_month: tuple(int(v) for v in r[2:]) for r in result.collect()}


def test_late_corrected_and_moved_transactions(spark):
    feed = sale(spark, ("in time", "A", 1, day(2, 4)), ("late", "A", 10, day(2, 4, 1)),
                ("corrected", "A", 100, day(1, 9)), ("corrected", "A", 50, day(3, 1)),
                ("moved", "B", 1000, day(1, 9)), ("no header", "C", 5, day(1, 9)))
    got = restated(spark, feed, sent(spark, ("B", 2, day(2, 20))), stored(spark, ("A", 1), ("B", 1)))
    assert got == {1: (2202, 1, 20, 1, 2000, 1, -100, 122), 2: (2000, 0, 0, 0, 0, 0, 0, 2000)}


def test_no_rows_and_months_that_do_not_exist(spark):
    assert restated(spark, sale(spark), sent(spark), stored(spark)) == {}
    assert restated(spark, sale(spark, ("t", "A", 1, day(1, 9))), sent(spark),
                    stored(spark, ("A", 13))) == {}


def test_lots_by_location_and_horizon(spark):
    def row(txn, inventory, kind, quantity, expiry, batch=1):
        return (txn, inventory, None, "S", None, quantity, None, None, kind, None, None, "EA",
                "L1", expiry, batch, day(1, 1))

    today = dt.date(2025, 1, 10)
    soon = today + dt.timedelta(days=90)
    feed = spark.createDataFrame([
        row("a", "A", " inbound", 10, soon), row("a", "A", "INBOUND", 12, soon, 2),
        row(None, "B", "OUTBOUND", 3, soon), row(None, "B", "OUTBOUND", 3, soon),
        row("b", "X", None, 4, today), row("c", "X", "RETURN", None, today - dt.timedelta(1)),
        row("d", "A", "INBOUND", 1, soon + dt.timedelta(1)), row("e", "A", "INBOUND", 1, None),
    ], schemas.TXN_FEED_V2)
    places = spark.createDataFrame([("A", "P"), ("B", "P")], "inventory_id string, location_id string")
    got = {(r.location_id, r.expiry_date): tuple(r[5:])
           for r in expiring_lots(feed, places, today).collect()}
    assert got == {("P", soon): (False, 12, 6, 0), (None, today): (False, 0, 0, 4),
                   (None, today - dt.timedelta(1)): (True, 0, 0, 0)}
