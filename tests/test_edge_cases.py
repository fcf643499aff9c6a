"""Boundary cases whose expected values are written out by hand."""

import datetime as dt
from decimal import Decimal

from stockledger.functions.rules import normalize_code
from stockledger.operators.analytics import abc_classification
from stockledger.operators.graph import connected_components
from stockledger.operators.quality import raw_data_key_profile
from stockledger.operators.reconcile import reconcile
from stockledger.operators.summaries import closing_stock_by_period


def test_closing_stock_counts_movement_of_any_year_and_fills_quiet_periods(spark):
    headers = spark.createDataFrame([("H", "L")], "inventory_id string, location_id string")
    rows = [("H", "S", 10, Decimal("1.00"), dt.datetime(2014, 11, 5, 12)),
            ("H", "S", 1, Decimal("2.00"), dt.datetime(2015, 1, 14, 12)),
            ("H", "S", 5, Decimal("1.00"), None)]
    moves = spark.createDataFrame(rows, "inventory_id string, sku string, quantity int, "
                                        "total_value decimal(12,2), transaction_date timestamp")
    got = [(r.fiscal_year, r.fiscal_month, r.fiscal_period_end_date, r.net_quantity,
            r.closing_quantity, r.closing_value)
           for r in closing_stock_by_period(headers, moves)
           .orderBy("fiscal_year", "fiscal_month").collect()]
    assert got == [(2014, 11, dt.date(2014, 11, 23), 10, 10, Decimal("1.00")),
                   (2014, 12, dt.date(2014, 12, 28), 0, 10, Decimal("1.00")),
                   (2015, 1, dt.date(2015, 1, 25), 1, 11, Decimal("3.00"))]


def test_class_b_includes_exactly_ninety_five_percent(spark):
    rows = [("A", Decimal("1.12")), ("B", Decimal("0.21")), ("C", Decimal("0.07"))]
    df = spark.createDataFrame(rows, "sku string, total_value decimal(12,2)")
    assert {r.sku: r.abc_class for r in abc_classification(df).collect()} == {
        "A": "A", "B": "B", "C": "C"}


def test_payloads_with_more_than_one_object_or_single_quotes_are_invalid(spark):
    # Deliberately damaged payloads, made up for this test.
    bad = ['{"a":1}{"b":2}', "{'a':1}", '{"a": 1} x }', '{"a":1},{"b":2}', "[1]", "", '{"a"']
    rows = [(text,) for text in [*bad, ' {"k": {"n": [1]}} ', None]]
    df = spark.createDataFrame(rows, "raw_data string")
    got = {r.json_key: r.row_count for r in raw_data_key_profile({"feed": df}).collect()}
    assert got == {"#invalid": len(bad), "k": 1, "#null": 1}


def test_reconciliation_tells_apart_the_two_hours_of_a_clock_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        one, other = (spark.sql(f"select 'x' id, timestamp_micros({s}000000) t")
                      for s in (1699162200, 1699165800))
        assert [r.status for r in reconcile(one, other, "id", ["t"]).collect()] == ["changed"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_codes_lose_any_surrounding_white_space(spark):
    df = spark.createDataFrame([("\t a1 \r\n",)], "sku string")
    assert df.select(normalize_code("sku")).first()[0] == "A1"


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i + 1, i) for i in range(100, 400)] + [(1000, i) for i in range(1001, 1050)]
    edges += [(7, 7), (None, 8), (100, 101)]
    got = connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()
    assert dict(got) == ({i: 100 for i in range(100, 401)} | {7: 7}
                         | {i: 1000 for i in range(1000, 1050)})
