"""Calendar dimension generation (Gregorian and 4-4-5) and its profile.

A calendar is one row per day between two bounds, both included, and empty
when the end precedes the start.  Bounds are dates, or are taken from the
first and last UTC day of a timestamp column in a fact table.  The day rows
come from ``spark.range`` (explicit bounds, spread over partitions) or from a
``sequence`` over a one-row bounds frame (data-derived bounds, no driver
round trip); either way the size is the number of days, never the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.functions.dates import gregorian_columns, retail_445_columns, utc_date

# Default calendar range: 2015-01-01 to 2030-12-31.
DEFAULT_START = dt.date(2015, 1, 1)
DEFAULT_END = dt.date(2030, 12, 31)

# A calendar up to this many days is broadcast to the fact side of a join.
BROADCAST_MAX_DAYS = 200_000


def as_date(d) -> dt.date:
    """A date from a date or an ISO ``yyyy-MM-dd`` text."""
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One ``calendar_date`` row per day from ``start`` to ``end`` inclusive."""
    start, end = as_date(start), as_date(end)
    days = max((end - start).days + 1, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("calendar_date"))


def date_spine_from(bounds: DataFrame, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """Days between the bounds held by a one-row frame; none when reversed or NULL."""
    return (bounds.where(F.col(start_col) <= F.col(end_col))
            .select(F.explode(F.sequence(F.col(start_col), F.col(end_col))).alias("calendar_date")))


def transaction_day_bounds(txn: DataFrame, start=None, end=None,
                           ts_col: str = "transaction_date") -> DataFrame:
    """One row with ``start`` and ``end``: given bounds, else the first/last UTC day of ``ts_col``."""
    day = utc_date(ts_col)
    start_c = F.lit(as_date(start)) if start is not None else F.min(day)
    end_c = F.lit(as_date(end)) if end is not None else F.max(day)
    return txn.agg(start_c.alias("start"), end_c.alias("end"))


def with_gregorian(days: DataFrame) -> DataFrame:
    return days.select(*gregorian_columns("calendar_date"))


def with_retail_445(days: DataFrame) -> DataFrame:
    return days.select(*retail_445_columns("calendar_date"))


def gregorian_calendar(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The 16-column calendar dimension under Gregorian rules."""
    return with_gregorian(date_spine(spark, start, end))


def calendar_445(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The 16-column calendar dimension under the 4-4-5 retail rules."""
    return with_retail_445(date_spine(spark, start, end))


def calendar_for_transactions(txn: DataFrame, start=None, end=None,
                              rules: str = "gregorian") -> DataFrame:
    """Calendar whose missing bounds come from the transactions' day span."""
    if start is not None and end is not None:
        spark = txn.sparkSession
        days = date_spine(spark, start, end)
    else:
        days = date_spine_from(transaction_day_bounds(txn, start, end))
    return with_gregorian(days) if rules == "gregorian" else with_retail_445(days)


def calendar_profile(calendar: DataFrame) -> DataFrame:
    """One row: first and last day, row count and distinct fiscal years."""
    return calendar.agg(
        F.min("calendar_date").alias("min_date"),
        F.max("calendar_date").alias("max_date"),
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("fiscal_year").alias("distinct_years"))


def calendar_days(start, end) -> int:
    return max((as_date(end) - as_date(start)).days + 1, 0)


def calendar_side(calendar: DataFrame, days: int | None) -> DataFrame:
    """Mark a calendar for broadcast when its day count is known to be small."""
    if days is not None and days <= BROADCAST_MAX_DAYS:
        return F.broadcast(calendar)
    return calendar
