"""Stock valuation: receipts still in stock, and margins at the cost of the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockledger.functions.dates import utc_date, utc_month
from stockledger.functions.numeric import safe_to_decimal
from stockledger.functions.rules import normalize_code
from stockledger.operators.joins import skew_split_join

VALUE = "decimal(22,2)"
MARGIN = "decimal(38,2)"
# Largest unit cost that a DECIMAL(10,2) price can hold.
COST_LIMIT = "99999999.99"


def is_outbound() -> Column:
    return normalize_code("transaction_type") == "OUTBOUND"


def fifo_stock_valuation(header_first: DataFrame, txn_first: DataFrame, as_of) -> DataFrame:
    """Receipts still in stock at the end of day ``as_of`` when the oldest leave first.

    The stock of a location and SKU consists of its latest receipts, counted back until they
    reach it; the oldest of these may count in part.  Outbound rows move their quantity out,
    all others move it as stored, and every row that moves more than zero is a receipt.

    Whole days are counted back first, over one row per location, SKU and day.  Only the days
    that reach into the stock are then opened, each by itself, so no task sorts all receipts
    of a popular SKU.
    """
    quantity = F.col("quantity").cast("bigint")
    moves = (txn_first.withColumn("day", utc_date("transaction_date"))
             .where(F.col("day") <= F.lit(as_of).cast("date"))
             .select("inventory_id", "sku", "transaction_id", "transaction_date", "unit_price",
                     "day", F.when(is_outbound(), -quantity).otherwise(quantity).alias("moved")))
    placed = skew_split_join(moves, header_first.select("inventory_id", "location_id"),
                             "inventory_id")
    item = ["location_id", "sku"]
    received = F.greatest("moved", F.lit(0))
    newest_first = Window.partitionBy(*item).orderBy(F.desc("day"))
    days = (placed.groupBy(*item, "day")
            .agg(F.sum("moved").alias("net"), F.sum(received).alias("received"))
            .withColumn("stock", F.sum("net").over(Window.partitionBy(*item)))
            .withColumn("newer_days", F.sum("received").over(newest_first) - F.col("received"))
            .where((F.col("received") > 0) & (F.col("newer_days") < F.col("stock")))
            .select(*item, "day", (F.col("stock") - F.col("newer_days")).alias("open")))
    latest_first = Window.partitionBy(*item, "day").orderBy(
        F.desc("transaction_date"), F.desc("transaction_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    left = F.least(F.col("moved"), F.col("open") - (F.sum("moved").over(latest_first)
                                                    - F.col("moved")))
    return (placed.where("moved > 0").join(days, [*item, "day"])
            .withColumn("remaining_quantity", left).where("remaining_quantity > 0")
            .select(*item, "transaction_id", "transaction_date", "remaining_quantity",
                    "unit_price",
                    (F.col("remaining_quantity").cast("decimal(19,0)") * F.col("unit_price"))
                    .cast(VALUE).alias("remaining_value"),
                    F.date_diff(F.lit(as_of).cast("date"), "day").alias("age_days")))


def cost_versions(items: DataFrame) -> DataFrame:
    """``unit_cost`` of each normalized SKU with the time from and until which it held.

    The cost is NULL where it can't be read or is too large for a price.  Of several rows with
    one time the greatest counts.
    """
    cost = F.round(safe_to_decimal(F.col("row.unit_cost")), 2)
    return (items.groupBy(normalize_code("sku").alias("sku"), F.col("updated_at").alias("since"))
            .agg(F.max(F.struct(*items.columns)).alias("row"))
            .select("sku", "since", F.when(F.abs(cost) <= F.lit(COST_LIMIT).cast(MARGIN), cost)
                    .cast("decimal(10,2)").alias("unit_cost"))
            .withColumn("until", F.lead("since").over(
                Window.partitionBy("sku").orderBy("since"))))


def outbound_margin(txn_first: DataFrame, items: DataFrame) -> DataFrame:
    """Value, cost and margin of outbound goods per normalized SKU and UTC month.

    Each transaction takes the cost version that held at its own time.  Versions are first
    brought to the months in which their SKU moved, so that rows meet only the few versions
    of their month, by equal keys.
    """
    sold = txn_first.where(is_outbound()).select(
        normalize_code("sku").alias("sku"), utc_month("transaction_date").alias("txn_month"),
        "transaction_date", "quantity", "total_value")
    months = sold.select("sku", "txn_month").distinct()
    held = (months.join(cost_versions(items), "sku")
            .where((utc_month("since") <= F.col("txn_month"))
                   & (F.col("until").isNull() | (utc_month("until") >= F.col("txn_month")))))
    at = F.col("s.transaction_date")
    costed = (sold.alias("s").join(
        held.alias("h"), (F.col("s.sku") == F.col("h.sku"))
        & (F.col("s.txn_month") == F.col("h.txn_month")) & (at >= F.col("h.since"))
        & (F.col("h.until").isNull() | (at < F.col("h.until"))), "left")
        .select("s.*", "h.unit_cost"))
    known = F.col("unit_cost").isNotNull()
    cost = F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost")
    return (costed.groupBy("sku", "txn_month")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("total_value").cast(VALUE).alias("total_value"),
                 F.count_if(~known).cast("bigint").alias("uncosted_count"),
                 F.sum(F.when(known, F.col("total_value"))).cast(VALUE).alias("costed_value"),
                 F.sum(cost).cast(MARGIN).alias("total_cost"))
            .withColumn("margin", (F.col("costed_value") - F.col("total_cost")).cast(MARGIN)))
