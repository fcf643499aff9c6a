"""Calendar jobs: generate, profile and refresh the calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from stockledger import schemas
from stockledger.operators.calendar import (DEFAULT_END, DEFAULT_START, as_date, calendar_for_transactions, calendar_profile,
                                            date_spine, transaction_day_bounds, with_gregorian,
                                            with_retail_445)
from stockledger.plans import DEFAULT_RUN_TS
from stockledger.session import fresh_namespace
from stockledger.sources.feeds import read_table
from stockledger.sources.tables import create_table, qualified, replace_table


def gregorian_calendar_job(spark: SparkSession, data_dir: str, start=None,
                           end=None) -> DataFrame:
    """Gregorian calendar over the transaction day span (or the given bounds)."""
    return calendar_for_transactions(read_table(spark, data_dir, "stock_txn"), start, end)


def calendar_445_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """4-4-5 calendar over the transaction day span (or the given bounds)."""
    return calendar_for_transactions(read_table(spark, data_dir, "stock_txn"), start, end, "445")


def calendar_profile_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Profile of the Gregorian calendar over the transaction day span."""
    return calendar_profile(gregorian_calendar_job(spark, data_dir, start, end))


def calendar_refresh(spark: SparkSession, start, end, namespace: str, run_ts=None,
                     catalog: str = "spark_catalog", rules: str = "gregorian") -> DataFrame:
    """Replace the calendar table with the days ``start``..``end`` and profile it.

    The write is observed, so the generated-day count comes from the write
    itself; the profile is read back from the written table.
    """
    table = qualified(namespace, "calendar_dim", catalog)
    create_table(spark, table, schemas.CALENDAR_DIM)
    days = date_spine(spark, start, end)
    calendar = with_gregorian(days) if rules == "gregorian" else with_retail_445(days)
    obs = Observation("calendar_write")
    observed = calendar.observe(obs, F.count(F.lit(1)).alias("days"))
    replace_table(spark, observed, table, "calendar", schemas.CALENDAR_DIM)
    generated = int(obs.get["days"])
    profile = calendar_profile(spark.table(table))
    ts = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    return profile.select(
        F.lit("SUCCESS").alias("status"),
        F.lit(generated).cast("bigint").alias("records_generated"),
        F.lit(f"{start:%Y-%m-%d} to {end:%Y-%m-%d}").alias("date_range"),
        ts.alias("timestamp"), F.lit(catalog).alias("catalog"), F.lit(namespace).alias("schema"),
        "min_date", "max_date", "total_records", "distinct_years")


def calendar_refresh_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Regenerate the calendar table for the transaction day span into a new namespace.

    Missing bounds are the first and last UTC transaction day (one aggregate
    row brought to the driver).
    """
    if start is None or end is None:
        bounds = transaction_day_bounds(read_table(spark, data_dir, "stock_txn"), start, end).first()
        # A table without days gets the default range.
        start, end = bounds["start"] or DEFAULT_START, bounds["end"] or DEFAULT_END
    return calendar_refresh(spark, as_date(start), as_date(end),
                            fresh_namespace(spark, "calendar"), DEFAULT_RUN_TS)
