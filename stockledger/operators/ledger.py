"""Postings to open months: what arrives late is booked when it arrives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from stockledger.functions.dates import utc_month
from stockledger.functions.numeric import exact_line_value
from stockledger.functions.rules import valid_transaction

VALUE = "decimal(22,2)"
GRACE = dt.timedelta(hours=72)


def ledger_entries(feed: DataFrame, grace: dt.timedelta = GRACE) -> DataFrame:
    """One entry for each valid feed row, and a reversal of the row that it corrects.

    A transaction sent again replaces its last version: that one is reversed, under its own
    month, at the time the new one arrives.  A month closes ``grace`` after its end.  An entry
    whose month is closed by the time it arrives is posted to the earliest month still open,
    so sums over a closed posting month never change.
    """
    order = Window.partitionBy("transaction_id").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("received_at", "batch_id", *feed.columns)])
    # A transaction has a handful of rows (one per send), so each window is small.
    rows = feed.where(valid_transaction()).select(
        "transaction_id", F.col("received_at").alias("entered_at"), F.struct(
            F.lit(False).alias("is_reversal"),
            utc_month("transaction_date").alias("transaction_month"),
            F.col("quantity").cast("bigint").alias("quantity"),
            exact_line_value("quantity", "unit_price").cast(VALUE).alias("value"))
        .alias("entry"), F.lag(F.struct("transaction_date", "quantity", "unit_price")).over(order)
        .alias("before"))
    reversal = F.when(F.col("before").isNotNull(), F.struct(
        F.lit(True).alias("is_reversal"),
        utc_month("before.transaction_date").alias("transaction_month"),
        (-F.col("before.quantity").cast("bigint")).alias("quantity"),
        (-exact_line_value("before.quantity", "before.unit_price")).cast(VALUE).alias("value")))
    first_open = utc_month(F.col("entered_at") - F.lit(grace))
    return (rows.select("transaction_id", "entered_at",
                        F.explode(F.array_compact(F.array("entry", reversal))).alias("entry"))
            .select("transaction_id", "entered_at", "entry.*")
            .withColumn("posting_month", F.greatest("transaction_month", first_open)))


def posted_totals(entries: DataFrame) -> DataFrame:
    """Quantity and value per posting month and transaction month, without empty pairs."""
    return (entries.groupBy("posting_month", "transaction_month")
            .agg(F.sum("quantity").alias("quantity"), F.sum("value").cast(VALUE).alias("value"))
            .where("quantity <> 0 or value <> 0"))
