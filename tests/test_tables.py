"""Table writes: append widening, positional insert, deployment, snapshot/restore,
compaction and partitioned export."""

import datetime as dt
import uuid
from collections import Counter

from pyspark.sql import functions as F

from stockledger import schemas
from stockledger.session import fresh_namespace, fresh_path
from stockledger.sources import snapshots
from stockledger.sources.feeds import read_table
from stockledger.sources.tables import (append_table, as_text, create_table,
                                        deploy_inventory_objects, insert_by_position, qualified,
                                        save_new_table)
from stockledger.plans.loads import export_fiscal_partitions


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_append_widens_and_old_rows_read_null(spark):
    ns = fresh_namespace(spark, "t")
    table = qualified(ns, "t")
    append_table(spark, spark.createDataFrame([(1, "a")], "id int, v string"), table)
    append_table(spark, spark.createDataFrame([(2, "b", 7)], "id int, v string, extra int"), table)
    assert _rows(spark.table(table)) == Counter({(1, "a", None): 1, (2, "b", 7): 1})


def test_insert_by_position_casts_text(spark, small_dir):
    ns = fresh_namespace(spark, "t")
    table = qualified(ns, "h")
    create_table(spark, table, schemas.INVENTORY_HEADER)
    ts = dt.datetime(2024, 1, 1, 6, 30)
    rows = spark.createDataFrame(
        [("INV-1", "LOC-1", "2024-01", 2024, 1, 1, ts, ts, "system", "system"),
         ("INV-2", None, None, None, 13, None, ts, ts, "system", "system")],
        "inventory_id string, location_id string, fiscal_period string, fiscal_year int, "
        "fiscal_month int, fiscal_quarter int, created_date timestamp, updated_date timestamp, "
        "created_by string, updated_by string")
    insert_by_position(spark, as_text(rows), table)
    assert _rows(spark.table(table)) == _rows(rows)


def test_deploy_twice(spark, small_dir):
    inv, md = f"inv_{uuid.uuid4().hex[:6]}", f"md_{uuid.uuid4().hex[:6]}"
    h = read_table(spark, small_dir, "stock_header").schema
    t = read_table(spark, small_dir, "stock_txn").schema
    first = {r.object_name: r.action for r in
             deploy_inventory_objects(spark, h, t, None, inv, md).collect()}
    assert len(first) == 8 and set(first.values()) == {"CREATED"}
    second = {r.object_name: (r.object_type, r.action) for r in
              deploy_inventory_objects(spark, h, t, None, inv, md).collect()}
    assert {a for _, a in second.values()} == {"EXISTS", "REPLACED"}
    assert second[f"{inv}.v_inventory_txn_header"] == ("VIEW", "REPLACED")
    value = spark.sql(f"SELECT {md}.safe_to_decimal('$1,234.56') AS v").first().v
    assert str(value) == "1234.5600000000"


def test_snapshot_restore_round_trip(spark, small_dir):
    ns = fresh_namespace(spark, "t")
    table = qualified(ns, "txn")
    save_new_table(spark, read_table(spark, small_dir, "stock_txn"), table)
    before = _rows(spark.table(table))
    folder = fresh_path(spark, "snap")
    snapshots.snapshot(spark, spark.table(table), folder)
    append_table(spark, spark.table(table).limit(5).withColumn("extra", F.lit(1)), table)
    assert "extra" in spark.table(table).columns
    snapshots.restore(spark, folder, table)
    assert "extra" not in spark.table(table).columns
    assert _rows(spark.table(table)) == before
    snapshots.restore(spark, folder, table)
    assert _rows(spark.table(table)) == before


def test_compaction_keeps_rows_and_reduces_files(spark, small_dir):
    ns = fresh_namespace(spark, "t")
    table = qualified(ns, "txn")
    read_table(spark, small_dir, "stock_txn").repartition(40).write.saveAsTable(table)
    before = _rows(spark.table(table))
    assert len(spark.table(table).inputFiles()) > 10
    snapshots.compact(spark, table, target_bytes=1 << 20)
    assert _rows(spark.table(table)) == before
    assert len(spark.table(table).inputFiles()) == 1


def test_export_replaces_only_written_months(spark, small_dir):
    txn = read_table(spark, small_dir, "stock_txn")
    table = qualified(fresh_namespace(spark, "t"), "by_month")
    full = export_fiscal_partitions(spark, txn, table)
    assert _rows(full) == _rows(txn.withColumn("txn_month", F.date_format(
        "transaction_date", "yyyy-MM")))
    month = full.select("txn_month").first().txn_month
    month_rows = full.where(F.col("txn_month") == month).count()
    subset = txn.where(F.date_format("transaction_date", "yyyy-MM") == month).limit(1)
    again = export_fiscal_partitions(spark, subset, table)
    counts = Counter(r.txn_month for r in again.select("txn_month").collect())
    assert counts[month] == 1
    assert sum(counts.values()) == txn.count() - month_rows + 1


def test_table_health_missing_and_bounds(spark, small_dir):
    from stockledger.operators.quality import table_health
    from stockledger.sources.feeds import table_path

    exp = [("stock_txn", 1, None), ("stock_header", 1, 5), ("nowhere", 0, None)]
    paths = {"stock_txn": table_path(small_dir, "stock_txn"),
             "stock_header": table_path(small_dir, "stock_header"),
             "nowhere": table_path(small_dir, "no_such_table")}
    got = {r.table_name: tuple(r)[1:] for r in table_health(spark, exp, paths).collect()}
    assert got["nowhere"] == (False, False, None, False)
    assert got["stock_txn"][:2] == (True, True) and got["stock_txn"][3] is True
    assert got["stock_header"][3] is False


def test_quality_report_on_empty_table_gives_zeros(spark):
    from stockledger.operators.quality import quality_report

    empty = spark.createDataFrame([], "upc string, quantity int, unit_price decimal(10,2)")
    got = {r.check_name: r.issue_count for r in quality_report(empty).collect()}
    assert got == {"Missing UPC": 0, "Negative Quantity": 0, "Zero Price": 0}


def test_restore_changes_the_columns_of_a_managed_table(spark, small_dir):
    ns = fresh_namespace(spark, "t")
    table = qualified(ns, "managed")
    spark.createDataFrame([(1, "a")], "id int, v string").write.saveAsTable(table)
    folder = fresh_path(spark, "snap")
    snapshots.snapshot(spark, spark.table(table), folder)
    append_table(spark, spark.createDataFrame([(2, "b", 3)], "id int, v string, w int"), table)
    snapshots.restore(spark, folder, table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, "a")]
    others = {t.name for t in spark.catalog.listTables(ns)} - {"managed"}
    assert [spark.table(f"{ns}.{name}").count() for name in others] == [2]


def test_scan_and_overwrite_table(spark):
    from stockledger.sources.tables import overwrite_table, scan_table

    ns = fresh_namespace(spark, "t")
    table = qualified(ns, "t")
    save_new_table(spark, spark.createDataFrame([(1, "a")], "id int, v string"), table)
    overwrite_table(spark, spark.createDataFrame([(2, 3.5)], "id int, w double"), table)
    out = scan_table(spark, ns, "t")
    assert out.columns == ["id", "v", "w"]
    assert [tuple(r) for r in out.collect()] == [(2, None, 3.5)]
