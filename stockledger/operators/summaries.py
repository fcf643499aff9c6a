"""Inventory value reports: fiscal summaries, rollups, movement and position.

Every report aggregates the transaction side by its join key first (a partial
aggregate per task, then one row per key), and only then meets the headers or
the calendar.  Join inputs therefore shrink to one row per key, header
repeats still multiply exactly as a row-level join would, and a hot inventory
id or SKU never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stockledger.functions.dates import (iso_week, iso_week_year, retail_445_bounds,
                                         retail_445_month, utc_date, utc_month)
from stockledger.functions.numeric import decimal_mean
from stockledger.functions.rules import normalize_code
from stockledger.operators.calendar import (DEFAULT_END, DEFAULT_START, calendar_445,
                                            calendar_days, calendar_side, gregorian_calendar)
from stockledger.operators.joins import transaction_totals_by_id

PERIOD_KEYS = ["fiscal_year", "fiscal_quarter", "fiscal_month"]
VALUE_TOTAL = "decimal(22,2)"


def order_by_period(df: DataFrame) -> DataFrame:
    """Ascending by fiscal year, quarter and month."""
    return df.orderBy(*PERIOD_KEYS)


def fiscal_summary(header: DataFrame, txn: DataFrame) -> DataFrame:
    """Per header fiscal month: headers, matched transactions, value and mean price.

    Equivalent to grouping ``header LEFT JOIN txn`` by the header's fiscal
    period, with transaction totals pre-aggregated per inventory id.
    """
    per_id = transaction_totals_by_id(txn)
    joined = header.select("inventory_id", *PERIOD_KEYS).join(per_id, "inventory_id", "left")
    return (joined.groupBy(*PERIOD_KEYS)
            .agg(F.count_distinct("inventory_id").alias("inventory_count"),
                 F.coalesce(F.sum("all_rows"), F.lit(0)).cast("bigint").alias("transaction_count"),
                 F.sum("value_sum").cast(VALUE_TOTAL).alias("total_inventory_value"),
                 decimal_mean(F.sum("price_sum"), F.sum("price_rows")).alias("avg_unit_price"))
            .transform(order_by_period))


def fiscal_rollup(header: DataFrame, txn: DataFrame) -> DataFrame:
    """The fiscal summary with quarter, year and grand-total subtotal rows."""
    per_id = transaction_totals_by_id(txn)
    joined = header.select("inventory_id", *PERIOD_KEYS).join(per_id, "inventory_id", "left")
    level = (F.when(F.grouping_id() == 0, "month").when(F.grouping_id() == 1, "quarter")
             .when(F.grouping_id() == 3, "year").otherwise("total"))
    return (joined.rollup(*PERIOD_KEYS)
            .agg(level.alias("level"),
                 F.count_distinct("inventory_id").alias("inventory_count"),
                 F.coalesce(F.sum("all_rows"), F.lit(0)).cast("bigint").alias("transaction_count"),
                 F.sum("value_sum").cast(VALUE_TOTAL).alias("total_inventory_value"))
            .select("level", *PERIOD_KEYS, "inventory_count", "transaction_count",
                    "total_inventory_value"))


def location_period_value(header: DataFrame, txn: DataFrame) -> DataFrame:
    """Per header location and transaction month: rows, quantity and value of the join."""
    per_id = transaction_totals_by_id(txn.withColumn("txn_month", utc_month("transaction_date")),
                                      "txn_month")
    joined = header.select("inventory_id", "location_id").join(per_id, "inventory_id", "inner")
    return (joined.groupBy("location_id", "txn_month")
            .agg(F.sum("all_rows").cast("bigint").alias("transaction_count"),
                 F.sum("quantity_sum").cast("bigint").alias("quantity_sum"),
                 F.sum("value_sum").cast(VALUE_TOTAL).alias("total_value")))


def month_over_month_value(location_months: DataFrame) -> DataFrame:
    """Each location month's value next to the previous calendar month's value."""
    w = Window.partitionBy("location_id").orderBy("txn_month")
    month_start = F.to_date(F.concat(F.col("txn_month"), F.lit("-01")))
    prev_month = F.date_format(F.add_months(month_start, -1), "yyyy-MM")
    prev_value = F.when(F.lag("txn_month").over(w) == prev_month, F.lag("total_value").over(w))
    return (location_months.select("location_id", "txn_month", "total_value")
            .withColumn("previous_value", prev_value)
            .withColumn("change", (F.col("total_value") - F.col("previous_value"))
                        .cast("decimal(23,2)")))


def _per_day_totals(txn: DataFrame) -> DataFrame:
    return (txn.groupBy(utc_date("transaction_date").alias("calendar_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("total_value").alias("value_sum"),
                 F.sum("unit_price").alias("price_sum"),
                 F.count("unit_price").alias("price_rows")))


def _summary_by_calendar(txn: DataFrame, calendar: DataFrame, days: int,
                         extra_keys: list[str]) -> DataFrame:
    cal = calendar_side(calendar.select("calendar_date", *PERIOD_KEYS, *extra_keys), days)
    joined = _per_day_totals(txn).join(cal, "calendar_date", "inner")
    return (joined.groupBy(*PERIOD_KEYS, *extra_keys)
            .agg(F.sum("rows").cast("bigint").alias("transaction_count"),
                 F.sum("value_sum").cast(VALUE_TOTAL).alias("total_value"),
                 decimal_mean(F.sum("price_sum"), F.sum("price_rows")).alias("avg_unit_price")))


def txn_calendar_summary(txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per Gregorian month of each transaction's own day: rows, value and mean price."""
    cal = gregorian_calendar(txn.sparkSession, start, end)
    return _summary_by_calendar(txn, cal, calendar_days(start, end), [])


def fiscal_summary_445(txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per 4-4-5 period of each transaction's own day, with the period's bounds."""
    cal = calendar_445(txn.sparkSession, start, end)
    out = _summary_by_calendar(txn, cal, calendar_days(start, end),
                               ["fiscal_period_start_date", "fiscal_period_end_date"])
    return out.select(*PERIOD_KEYS, "fiscal_period_start_date", "fiscal_period_end_date",
                      "transaction_count", "total_value", "avg_unit_price")


def daily_movement(txn: DataFrame) -> DataFrame:
    """Per UTC day and normalized transaction type: rows, quantity and value."""
    return (txn.groupBy(utc_date("transaction_date").alias("txn_day"),
                        normalize_code("transaction_type").alias("transaction_type"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("quantity").cast("bigint").alias("quantity_sum"),
                 F.sum("total_value").cast(VALUE_TOTAL).alias("value_sum")))


def stock_position_running(txn: DataFrame) -> DataFrame:
    """Per SKU and day: net quantity, and the running quantity up to that day.

    The window runs over one row per SKU and day, so its partitions are
    bounded by the number of days however popular a SKU is.
    """
    daily = (txn.groupBy("sku", utc_date("transaction_date").alias("txn_day"))
             .agg(F.sum("quantity").cast("bigint").alias("net_quantity")))
    w = (Window.partitionBy("sku").orderBy("txn_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_quantity", F.sum("net_quantity").over(w).cast("bigint"))


def stock_on_hand_by_location(header_first: DataFrame, txn_first: DataFrame) -> DataFrame:
    """Quantity, value and last movement per header location and SKU."""
    per_id_sku = (txn_first.groupBy("inventory_id", "sku")
                  .agg(F.sum("quantity").alias("q"), F.sum("total_value").alias("v"),
                       F.max("transaction_date").alias("last")))
    joined = per_id_sku.join(header_first.select("inventory_id", "location_id"), "inventory_id")
    return (joined.groupBy("location_id", "sku")
            .agg(F.sum("q").cast("bigint").alias("quantity_on_hand"),
                 F.sum("v").cast(VALUE_TOTAL).alias("value_on_hand"),
                 F.max("last").alias("last_movement")))


def fiscal_attribution_gap(header: DataFrame, txn: DataFrame) -> DataFrame:
    """Per header fiscal period: joined pairs, and pairs whose own month differs."""
    per_id = (txn.groupBy("inventory_id", utc_month("transaction_date").alias("txn_month"))
              .agg(F.count(F.lit(1)).alias("n")))
    joined = header.select("inventory_id", "fiscal_period").join(per_id, "inventory_id")
    return (joined.groupBy("fiscal_period")
            .agg(F.sum("n").cast("bigint").alias("matched_rows"),
                 F.sum(F.when(F.col("txn_month") != F.col("fiscal_period"), F.col("n"))
                       .otherwise(0)).cast("bigint").alias("other_month_rows"))
            .withColumn("other_month_share",
                        F.col("other_month_rows").cast("double") / F.col("matched_rows")))


def inventory_value_by_category(txn: DataFrame, items: DataFrame) -> DataFrame:
    """Transaction rows and value per item category and month.

    Transactions are reduced to one row per normalized SKU and month before
    they meet the item master, whose size is that of the item list.
    """
    per_sku = (txn.groupBy(normalize_code("sku").alias("sku"),
                           utc_month("transaction_date").alias("txn_month"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("total_value").alias("v")))
    joined = per_sku.join(items.select("sku", "category"), "sku", "left")
    return (joined.groupBy("category", "txn_month")
            .agg(F.sum("n").cast("bigint").alias("transaction_count"),
                 F.sum("v").cast(VALUE_TOTAL).alias("total_value")))


def closing_stock_by_period(header_first: DataFrame, txn_first: DataFrame) -> DataFrame:
    """Per location, SKU and 4-4-5 period: the period's net movement and the closing
    position (quantity and value) at its end.

    A period without movement between two others has a row with the position
    carried over.  Transactions are reduced to one row per (inventory id, SKU,
    period) before they meet the headers, so the running window per (location,
    SKU) holds one row per period.  The period follows from the day itself,
    whatever its year.
    """
    day = utc_date("transaction_date")
    period = 12 * iso_week_year(day) + retail_445_month(iso_week(day)) - 1
    per_period = (txn_first.where(F.col("transaction_date").isNotNull())
                  .groupBy("inventory_id", "sku", period.alias("period"))
                  .agg(F.sum("quantity").alias("q"), F.sum("total_value").alias("v")))
    moved = (per_period.join(header_first.select("inventory_id", "location_id"), "inventory_id")
             .groupBy("location_id", "sku", "period")
             .agg(F.sum("q").cast("bigint").alias("q"), F.sum("v").cast(VALUE_TOTAL).alias("v")))
    order = Window.partitionBy("location_id", "sku").orderBy("period")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.coalesce(F.lead("period").over(order), F.col("period") + 1)
    positions = moved.select(
        "location_id", "sku", "period", "q", "v", F.sum("q").over(so_far).alias("closing_q"),
        F.sum("v").over(so_far).alias("closing_v"),
        F.sequence("period", following - 1).alias("periods"))
    every = positions.withColumn("at", F.explode("periods"))
    moving = F.col("at") == F.col("period")
    year, month = F.floor(F.col("at") / 12).cast("int"), F.pmod("at", F.lit(12)) + 1
    return every.select(
        "location_id", "sku", year.alias("fiscal_year"),
        F.floor((month + 2) / 3).cast("int").alias("fiscal_quarter"),
        month.cast("int").alias("fiscal_month"),
        retail_445_bounds(year, month)[1].alias("fiscal_period_end_date"),
        F.when(moving, F.col("q")).otherwise(0).cast("bigint").alias("net_quantity"),
        F.when(moving, F.col("v")).otherwise(0).cast(VALUE_TOTAL).alias("net_value"),
        F.col("closing_q").cast("bigint").alias("closing_quantity"),
        F.col("closing_v").cast("decimal(32,2)").alias("closing_value"))


def attribution_value_gap(header: DataFrame, txn: DataFrame) -> DataFrame:
    """Per location and month: value attributed by the header's fiscal period against
    value attributed by the transaction's own UTC month, and their difference.

    Over the transaction-header pairs (repeats multiply).  Transactions are
    reduced to one row per (inventory id, month) before meeting the headers.
    """
    per_id = (txn.groupBy("inventory_id", utc_month("transaction_date").alias("txn_month"))
              .agg(F.sum("total_value").alias("v")))
    pairs = per_id.join(header.select("inventory_id", "location_id", "fiscal_period"),
                        "inventory_id")
    by_header = (pairs.groupBy("location_id", F.col("fiscal_period").alias("period"))
                 .agg(F.sum("v").cast(VALUE_TOTAL).alias("header_value")))
    by_day = (pairs.groupBy("location_id", F.col("txn_month").alias("period"))
              .agg(F.sum("v").cast(VALUE_TOTAL).alias("transaction_day_value")))
    both = by_header.join(by_day, ["location_id", "period"], "full")
    header_value = F.coalesce("header_value", F.lit(0).cast(VALUE_TOTAL))
    day_value = F.coalesce("transaction_day_value", F.lit(0).cast(VALUE_TOTAL))
    return both.select("location_id", "period", header_value.alias("header_value"),
                       day_value.alias("transaction_day_value"),
                       (header_value - day_value).cast("decimal(23,2)").alias("difference"))
