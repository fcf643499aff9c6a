"""The published join views and the header-side join of the fiscal summary.

All joins are single-key equi-joins on exact ids: NULL keys never match and
repeated keys multiply rows.  The header side grows with the data, so it is
never forced into a broadcast; a hot inventory id on the transaction side is
split by adaptive skew-join handling.  The calendar side is bounded by the
number of days and is broadcast behind that bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockledger.operators.calendar import (DEFAULT_END, DEFAULT_START, calendar_days,
                                            calendar_side, gregorian_calendar)
from stockledger.functions.dates import utc_date


# A key holding at least this share of the fact rows is joined separately.
HOT_KEY_SHARE = 0.01
# The dimension rows of the hot keys are broadcast only up to this many rows.
HOT_SIDE_MAX_ROWS = 1_000_000
# Partitions that the fact rows of a hot key are dealt over beyond that.
SALTS = 64


def hot_keys(fact: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys holding at least ``share`` of the fact's rows (at most 1/share of them).

    One partial-then-final aggregation; only the few hot keys reach the driver.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return [r[0] for r in counts.where(F.col("n") >= total * F.lit(share)).select(key).collect()]


def skew_split_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                    share: float = HOT_KEY_SHARE) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``key`` with hot keys split off.

    Rows of hot keys (each at least ``share`` of the fact) are joined to a
    broadcast of the dimension rows of those keys, once that slice is
    counted and found small, else their fact rows are dealt over ``SALTS``
    partitions that each hold those dimension rows.  All other rows take an
    ordinary shuffled join (where adaptive skew handling still applies); rows
    without a key match nothing and go around it.  The result equals
    ``fact.join(dim, key, how)`` for inner and left joins.
    """
    keyed = fact.where(F.col(key).isNotNull())
    hot = hot_keys(fact, key, share)
    is_hot = F.col(key).isin(hot)
    joined = keyed.where(~is_hot).join(dim.where(~is_hot), key, how)
    if hot:
        hot_fact, hot_dim = keyed.where(is_hot), dim.where(is_hot)
        if hot_dim.count() <= HOT_SIDE_MAX_ROWS:
            hot_part = hot_fact.join(F.broadcast(hot_dim), key, how)
        else:
            salt = F.pmod(F.xxhash64(*fact.columns), F.lit(SALTS)).cast("int")
            every_salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
            hot_part = (hot_fact.withColumn("__salt", salt)
                        .join(hot_dim.withColumn("__salt", every_salt),
                              [key, "__salt"], how).drop("__salt"))
        joined = joined.unionByName(hot_part)
    if how == "inner":
        return joined
    return joined.unionByName(fact.where(F.col(key).isNull()), allowMissingColumns=True)


def txn_with_header(txn: DataFrame, header: DataFrame) -> DataFrame:
    """Inner join of transactions to headers: id, location, date and line value.

    A row-level join: a hot inventory id is split off and joined to a
    broadcast of its few header rows.
    """
    t = txn.select("transaction_id", "inventory_id", "transaction_date", "total_value")
    h = header.select("inventory_id", "location_id")
    return (skew_split_join(t, h, "inventory_id", "inner")
            .select("transaction_id", "inventory_id", "location_id", "transaction_date",
                    "total_value"))


def txn_with_calendar(txn: DataFrame, calendar: DataFrame | None = None,
                      calendar_days_bound: int | None = None) -> DataFrame:
    """Transactions joined to the calendar day of their UTC transaction date."""
    if calendar is None:
        calendar = gregorian_calendar(txn.sparkSession)
        calendar_days_bound = calendar_days(DEFAULT_START, DEFAULT_END)
    cal = calendar_side(calendar.select("calendar_date", "fiscal_year", "fiscal_month",
                                        "fiscal_quarter"), calendar_days_bound)
    t = txn.select("transaction_id", utc_date("transaction_date").alias("calendar_date"))
    return (t.join(cal, "calendar_date", "inner")
            .select("transaction_id", "calendar_date", "fiscal_year", "fiscal_month",
                    "fiscal_quarter"))


def headers_with_txn(header: DataFrame, txn: DataFrame) -> DataFrame:
    """Left outer join keeping headers without transactions; orphans are dropped."""
    return header.join(txn, "inventory_id", "left")


def transaction_totals_by_id(txn: DataFrame, *extra_keys) -> DataFrame:
    """Per inventory id (and extra keys): rows, value and price sums.

    Aggregating the transaction side before it meets the headers makes the
    join one row per id on both sides, so a hot id costs one partial-aggregate
    row per task instead of a skewed join partition.
    """
    return (txn.groupBy("inventory_id", *extra_keys)
            .agg(F.count("transaction_id").alias("txn_rows"),
                 F.count(F.lit(1)).alias("all_rows"),
                 F.sum("total_value").alias("value_sum"),
                 F.count("total_value").alias("value_rows"),
                 F.sum("unit_price").alias("price_sum"),
                 F.count("unit_price").alias("price_rows"),
                 F.sum("quantity").alias("quantity_sum")))
