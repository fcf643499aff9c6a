"""Batch drift against exact distances, and across runs."""

from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from stockledger.plans import drift
from stockledger.plans.drift import batch_drift, batch_drift_job
from stockledger.session import fresh_namespace
from stockledger.sources.feeds import read_table
from stockledger.sources.tables import qualified


def exact_distances(rows, column):
    """Largest difference of the shares at or below any value, by looking at every value."""
    number = [(r.batch_id, float("-inf") if r[column] is None else r[column]) for r in rows]
    found, before = {}, []
    for batch in sorted({b for b, _ in number}):
        own = sorted(v for b, v in number if b == batch)
        found[batch] = (len(own), len(before), max(
            abs(bisect_right(own, v) / len(own) - bisect_right(before, v) / len(before))
            for v in {*own, *before}) if before else None)
        before = sorted(before + own)
    return found


def assert_close(result, rows):
    for column in ("quantity", "unit_price"):
        want = exact_distances(rows, column)
        got = {r.batch_id: r for r in result if r.column_name == column}
        assert set(got) == set(want)
        for batch, (size, before, distance) in want.items():
            row = got[batch]
            assert (row.batch_rows, row.baseline_rows) == (size, before)
            assert row.distance == (distance if distance is None
                                    else pytest.approx(distance, abs=0.01))


def test_distances_of_the_feed(spark, small_dir):
    feed = read_table(spark, small_dir, "txn_feed")
    assert_close(batch_drift_job(spark, small_dir).collect(), feed.collect())


def test_large_batches_and_a_surge_of_nulls(spark):
    n = F.col("id")
    feed = spark.range(60000).select(
        (n % 3).alias("batch_id"),
        F.when((n % 3 < 2) | (n % 5 > 0), F.xxhash64(n) % 1000).cast("int").alias("quantity"),
        (F.pmod(F.xxhash64(n, n), F.lit(10 ** 6)) * (n % 3 + 1) / 100).cast("decimal(10,2)")
        .alias("unit_price"))
    table = qualified(fresh_namespace(spark, "drift"), "summary")
    result = batch_drift(spark, feed, table).collect()
    assert_close(result, feed.collect())


def test_a_later_run_reads_new_batches_only_and_keeps_earlier_rows(spark, small_dir):
    feed = read_table(spark, small_dir, "txn_feed")
    middle = feed.agg(F.percentile("batch_id", 0.5)).first()[0]
    table = qualified(fresh_namespace(spark, "drift"), "summary")
    first = set(batch_drift(spark, feed.where(F.col("batch_id") <= middle), table).collect())
    later = feed.where(F.col("batch_id") > middle)
    both = batch_drift(spark, later, table).collect()
    assert first < set(both)
    assert_close(both, feed.collect())
    assert set(batch_drift(spark, feed, table).collect()) == set(both)


def test_an_empty_feed_has_no_batches(spark, small_dir):
    feed = read_table(spark, small_dir, "txn_feed").where("false")
    assert batch_drift(spark, feed, qualified(fresh_namespace(spark, "drift"), "s")).count() == 0


def test_many_batches_are_compared_in_blocks_without_a_row_for_each_rank(
        spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(drift, "BLOCK", 7)
    feed = read_table(spark, small_dir, "txn_feed")
    result = batch_drift(spark, feed, qualified(fresh_namespace(spark, "drift"), "summary"))
    assert_close(result.collect(), feed.collect())
    result.explain()
    assert "Generate" not in capsys.readouterr().out
