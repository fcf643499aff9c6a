"""Why a fiscal month's value is no longer the one first published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockledger.functions.dates import MICROS_PER_DAY
from stockledger.functions.numeric import exact_line_value
from stockledger.functions.rules import valid_transaction
from stockledger.operators.history import first_loaded_headers
from stockledger.operators.joins import skew_split_join

VALUE = "decimal(22,2)"


def _versions(df: DataFrame, key: str, ties: list[str]) -> DataFrame:
    """Rows with the time ``until`` which each is its key's latest (NULL: to this day).

    Of rows received at the same time only the greatest is ever the latest: the others end
    the moment they start.  A key has a handful of rows, so each window is small.
    """
    order = [F.col(c).asc_nulls_first() for c in ("received_at", "batch_id", *ties)]
    return df.withColumn("until", F.lead("received_at").over(
        Window.partitionBy(key).orderBy(*order)))


def transaction_versions(feed: DataFrame) -> DataFrame:
    """Valid feed rows with their value and the time during which each was current."""
    ties = ["inventory_id", "upc", "sku", "product_name", "quantity", "unit_price"]
    rows = feed.where(valid_transaction()).select("transaction_id", "received_at", "batch_id",
                                                  *ties)
    return _versions(rows, "transaction_id", ties).select(
        "transaction_id", "inventory_id", "received_at", "until",
        exact_line_value("quantity", "unit_price").cast(VALUE).alias("value"))


def publication_time(year, month, grace: dt.timedelta) -> Column:
    """``grace`` after the end of a UTC month."""
    after = F.add_months(F.make_date(year, month, F.lit(1)), 1)
    return F.timestamp_micros(F.unix_date(after) * F.lit(MICROS_PER_DAY)) + F.lit(grace)


def header_months(header_feed: DataFrame, stored: DataFrame, grace: dt.timedelta) -> DataFrame:
    """The fiscal months that each header belonged to when they were published, or belongs to now.

    A header's first stored row counts until the feed sends the header.
    """
    ties = ["location_id", "fiscal_period", "fiscal_year", "fiscal_month"]
    sent = header_feed.where("inventory_id is not null").select(
        "inventory_id", *ties, "received_at", "batch_id")
    known = first_loaded_headers(stored).select("inventory_id", *ties)
    year, month = F.col("fiscal_year"), F.col("fiscal_month")
    published = F.when(year.between(1, 9998) & month.between(1, 12),
                       publication_time(year, month, grace))
    was_current = (F.coalesce(F.col("received_at") <= published, F.lit(True))
                   & F.coalesce(F.col("until") > published, F.lit(True)))
    return (_versions(sent.unionByName(known, allowMissingColumns=True), "inventory_id", ties)
            .withColumn("published_at", published).where("published_at is not null")
            .select("inventory_id", "fiscal_year", "fiscal_month", "published_at",
                    was_current.alias("at_publication"), F.col("until").isNull().alias("is_current"))
            .where("at_publication or is_current"))


def fiscal_restatement(versions: DataFrame, months: DataFrame) -> DataFrame:
    """Per fiscal month, its published and its current value and what lies between them.

    ``versions`` come from ``transaction_versions`` and ``months`` from ``header_months``.  At
    any time a transaction has one version and a header one month, so each transaction has at
    most one published and one current value in a month.
    """
    published = (F.col("at_publication") & (F.col("received_at") <= F.col("published_at"))
                 & F.coalesce(F.col("until") > F.col("published_at"), F.lit(True)))
    current = F.col("is_current") & F.col("until").isNull()
    values = (skew_split_join(versions, months, "inventory_id")
              .withColumn("was", F.when(published, F.col("value")))
              .withColumn("now", F.when(current, F.col("value")))
              .where("was is not null or now is not null")
              .groupBy("transaction_id", "fiscal_year", "fiscal_month")
              .agg(F.max("was").alias("was"), F.max("now").alias("now")))

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(VALUE).alias(name)

    was, now = F.col("was"), F.col("now")
    return values.groupBy("fiscal_year", "fiscal_month").agg(
        total(was, "published_value"),
        F.count_if(was.isNull()).alias("added_count"),
        total(F.when(was.isNull(), now), "added_value"),
        F.count_if(now.isNull()).alias("removed_count"),
        total(F.when(now.isNull(), was), "removed_value"),
        F.count_if(was != now).alias("corrected_count"),
        total(now - was, "corrected_value"),
        total(now, "current_value"))
