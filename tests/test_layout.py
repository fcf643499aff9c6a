"""The clustered table layout: same rows, even files, few files for each filter."""

from collections import Counter, defaultdict
from math import ceil

import pytest
from pyspark.sql import functions as F

from stockledger.plans.loads import clustered_table_layout_job
from stockledger.session import fresh_namespace
from stockledger.sources.feeds import read_table
from stockledger.sources.layout import cluster_table, with_data_file
from stockledger.sources.tables import qualified


def files_read(rows, column):
    """Average number of files whose range of values holds a value, and the files that the
    value's own rows would fill, over all values of ``column``."""
    values = defaultdict(list)
    for r in rows:
        values[r.data_file].append(r[column])
    ranges = [(min(v), max(v)) for v in values.values()]
    counts = Counter(r[column] for r in rows)
    read = sum(low <= v <= high for v in counts for low, high in ranges) / len(counts)
    return read, sum(n * len(ranges) / len(rows) for n in counts.values()) / len(counts)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_filters_read_few_files(spark, data_root, folder):
    source = read_table(spark, f"{data_root}/{folder}", "stock_txn")
    laid = clustered_table_layout_job(spark, f"{data_root}/{folder}")
    assert laid.drop("data_file").schema == source.schema
    assert Counter(laid.drop("data_file").collect()) == Counter(source.collect())
    rows = laid.withColumn("day", F.to_date("transaction_date")).collect()
    sizes = Counter(r.data_file for r in rows)
    assert len(sizes) == 64 and max(sizes.values()) <= ceil(2 * len(rows) / 64)
    for column in ("sku", "day"):
        read, filled = files_read(rows, column)
        assert read <= 64 / 3 + filled


def test_a_table_is_laid_out_again_in_place(spark):
    rows = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'hot', cast(id % 50 as string)) AS sku", "cast(id % 7 as int) AS day")
    table = qualified(fresh_namespace(spark, "layout"), "moves")
    cluster_table(spark, rows, table, "sku", "day", 4)
    cluster_table(spark, spark.table(table), table, "sku", "day", 16)
    laid = with_data_file(spark.table(table)).collect()
    sizes = Counter(r.data_file for r in laid)
    assert len(laid) == 3000 and len(sizes) == 16 and max(sizes.values()) <= 2 * 3000 / 16


def test_fewer_rows_than_files_and_no_rows(spark):
    for count in (0, 1, 5):
        table = qualified(fresh_namespace(spark, "layout"), "moves")
        cluster_table(spark, spark.range(count).selectExpr("id AS a", "id AS b"), table,
                      "a", "b", 8)
        assert spark.table(table).count() == count
