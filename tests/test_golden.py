"""The small inventory fixture: five headers and seven transactions with known totals."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from stockledger import schemas
from stockledger.operators.conform import conform_headers, conform_transactions
from stockledger.operators.quality import quality_report
from stockledger.operators.summaries import fiscal_summary

T0 = dt.datetime(2024, 1, 15, 9, 0)


def _headers(spark, ids):
    rows = [(f"INV-2024-00{n}", f"LOC-00{n}", f"2024-0{n}", 2024, n, (n - 1) // 3 + 1, "LEGACY",
             "{}") for n in ids]
    return spark.createDataFrame(rows, schemas.SOURCE_HEADER)


def _txns(spark):
    rows = [("TXN-001", 1, 100, "25.99"), ("TXN-002", 1, 50, "15.50"), ("TXN-003", 2, 75, "35.75"),
            ("TXN-004", 3, 200, "12.25"), ("TXN-005", 4, 150, "22.50"), ("TXN-006", 4, 80, "18.75"),
            ("TXN-007", 5, 120, "28.99")]
    return spark.createDataFrame(
        [(t, f"INV-2024-00{h}", f"{h:012d}", f"SKU-{t}", "item", q, D(p), T0, "INBOUND",
          "LEGACY", None) for t, h, q, p in rows], schemas.SOURCE_TRANSACTION)


def test_fiscal_summary_golden(spark):
    h = conform_headers(_headers(spark, [1, 2, 3, 4, 5]), T0)
    t = conform_transactions(_txns(spark), T0)
    got = [tuple(r) for r in fiscal_summary(h, t).collect()]
    assert got == [
        (2024, 1, 1, 1, 2, D("3374.00"), D("20.745000")),
        (2024, 1, 2, 1, 1, D("2681.25"), D("35.750000")),
        (2024, 1, 3, 1, 1, D("2450.00"), D("12.250000")),
        (2024, 2, 4, 1, 2, D("4875.00"), D("20.625000")),
        (2024, 2, 5, 1, 1, D("3478.80"), D("28.990000")),
    ]
    assert sorted(r.issue_count for r in quality_report(t).collect()) == [0, 0, 0]


def test_header_without_transactions_and_repeated_batch(spark):
    h = conform_headers(_headers(spark, [4, 6]), T0)
    t = conform_transactions(_txns(spark), T0).where(F.col("inventory_id") == "INV-2024-004")
    doubled = t.unionByName(t)
    rows = {r.fiscal_month: tuple(r)[3:] for r in fiscal_summary(h, doubled).collect()}
    # 2 stored transactions appended twice: each header row now matches 4 rows.
    assert rows[4] == (1, 4, D("9750.00"), D("20.625000"))
    assert rows[6] == (1, 0, None, None)


def test_line_value_overflow_is_null(spark):
    df = spark.createDataFrame([("T", "I", "u", "s", None, 2_000_000_000, D("99999999.99"), T0,
                                 "IN", None, None)], schemas.SOURCE_TRANSACTION)
    assert conform_transactions(df, T0).first().total_value is None


def test_evolve_to_schema_narrows_widens_and_backfills(spark):
    from pyspark.sql import types as T

    from stockledger.operators.conform import evolve_to_schema

    df = spark.createDataFrame([(5_000_000_000, D("1.005"), "x")],
                               "quantity bigint, unit_price decimal(12,4), extra string")
    target = T.StructType([T.StructField("quantity", T.IntegerType()),
                           T.StructField("unit_price", T.DecimalType(10, 2)),
                           T.StructField("uom", T.StringType())])
    r = evolve_to_schema(df, target, {"uom": F.lit("EA")}).first()
    assert tuple(r) == (None, D("1.01"), "EA")


def test_split_by_contract_partitions_the_batch(spark):
    from stockledger.operators.quality import split_by_contract

    src = _txns(spark).withColumn("batch_id", F.lit(1)).withColumn("received_at", F.lit(T0))
    src = src.unionByName(src.limit(2).withColumn("upc", F.lit(None)))
    valid, rejected = split_by_contract(src)
    assert valid.count() + rejected.count() == src.count() and rejected.count() == 2


def test_stamp_audit_headers_with_txn_and_orphans(spark):
    from stockledger.operators.conform import stamp_audit
    from stockledger.operators.joins import headers_with_txn
    from stockledger.operators.quality import orphan_rows

    h = conform_headers(_headers(spark, [1, 2, 6]), T0)
    t = conform_transactions(_txns(spark), T0)
    restamped = stamp_audit(h, dt.datetime(2025, 1, 1), "system").first()
    assert (restamped.created_by, restamped.updated_date) == ("system", dt.datetime(2025, 1, 1))
    joined = headers_with_txn(h.select("inventory_id", "fiscal_month"),
                              t.select("inventory_id", "transaction_id"))
    per_header = {r.inventory_id: r.n for r in joined.groupBy("inventory_id")
                  .agg(F.count("transaction_id").alias("n")).collect()}
    assert per_header == {"INV-2024-001": 2, "INV-2024-002": 1, "INV-2024-006": 0}
    orphans = {r.transaction_id for r in orphan_rows(t, h, "inventory_id").collect()}
    assert orphans == {"TXN-004", "TXN-005", "TXN-006", "TXN-007"}


def test_raw_data_key_profile_odd_payloads(spark):
    from stockledger.operators.quality import raw_data_key_profile

    # Made-up payloads: valid, padded, repeated key, truncated, array, trailing text, NULL.
    payloads = ['{"a": 1, "b": 2}', ' {"a": 1}\n', '{"a": 1, "a": 2}', '{"a": 1', '[1, 2]',
                '{"a": 1} tail', None]
    df = spark.createDataFrame([(p,) for p in payloads], "raw_data string")
    got = {(r.json_key, r.row_count) for r in raw_data_key_profile({"t": df}).collect()}
    assert got == {("a", 3), ("b", 1), ("#invalid", 3), ("#null", 1)}


def test_sources_read_csv_and_json_under_declared_schema(spark, tmp_path):
    from stockledger.sources.feeds import source_headers, source_transactions

    csv = tmp_path / "headers.csv"
    csv.write_text("inventory_id,location_id,fiscal_period,fiscal_year,fiscal_month,"
                   "fiscal_quarter,source_system,raw_data\n"
                   "INV-1,LOC-1,2024-01,2024,1,1,LEGACY,\n"
                   "INV-2,,2024-02,not a year,2,1,,\n")
    h = source_headers(spark, str(csv), "csv", {"header": "true"})
    assert [tuple(r)[:4] for r in h.collect()] == [("INV-1", "LOC-1", "2024-01", 2024),
                                                  ("INV-2", None, "2024-02", None)]
    js = tmp_path / "txns.json"
    js.write_text('{"transaction_id": "T1", "quantity": 3, "unit_price": 2.5, '
                  '"transaction_date": "2024-01-15T09:00:00Z"}\n')
    t = conform_transactions(source_transactions(spark, str(js), "json"), T0).first()
    assert (t.transaction_id, t.quantity, t.total_value) == ("T1", 3, D("7.50"))
