"""How stock moves: turnover per period, and the times a location was out of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stockledger.functions.dates import iso_week, iso_week_year, retail_445_month, utc_date
from stockledger.operators.joins import skew_split_join
from stockledger.operators.valuation import is_outbound


def inventory_turnover(header_first: DataFrame, txn_first: DataFrame) -> DataFrame:
    """Per SKU and 4-4-5 period, outbound quantity over the average of opening and closing stock.

    Every period from a SKU's first to its last movement has a row.  The turnover is NULL where
    the average stock is zero or below.  Transactions are summed per header, SKU and period
    before they meet the headers, which only rule out those without one.
    """
    day = utc_date("transaction_date")
    period = 12 * iso_week_year(day) + retail_445_month(iso_week(day)) - 1
    moved = (txn_first.where("transaction_date IS NOT NULL")
             .groupBy("inventory_id", "sku", period.alias("period"))
             .agg(F.sum("quantity").alias("net"),
                  F.sum(F.when(is_outbound(), F.col("quantity"))).alias("outbound"))
             .join(header_first.select("inventory_id"), "inventory_id")
             .groupBy("sku", "period")
             .agg(F.coalesce(F.sum("net"), F.lit(0)).alias("net"),
                  F.coalesce(F.sum("outbound"), F.lit(0)).alias("outbound")))
    order = Window.partitionBy("sku").orderBy("period")
    until = F.coalesce(F.lead("period").over(order) - 1, F.col("period"))
    every = (moved.withColumn("closing", F.sum("net").over(order))
             .withColumn("until", until)
             .withColumn("at", F.explode(F.sequence("period", "until"))))
    moving = F.col("at") == F.col("period")
    month = F.pmod("at", F.lit(12)) + 1
    opening = F.when(moving, F.col("closing") - F.col("net")).otherwise(F.col("closing"))
    average = (F.col("opening_quantity") + F.col("closing_quantity")) / 2
    return (every.select("sku", F.floor(F.col("at") / 12).cast("int").alias("fiscal_year"),
                         F.floor((month + 2) / 3).cast("int").alias("fiscal_quarter"),
                         month.cast("int").alias("fiscal_month"),
                         F.when(moving, F.col("outbound")).otherwise(0).cast("bigint")
                         .alias("outbound_quantity"),
                         opening.alias("opening_quantity"),
                         F.col("closing").alias("closing_quantity"))
            .withColumn("turnover", F.when(average > 0, F.col("outbound_quantity") / average)))


def running_total(df: DataFrame, group: list[str], day: str, at: str, value: str,
                  name: str) -> DataFrame:
    """``df`` with the total of ``value`` in its group up to and including each row's ``at``.

    Whole days are totalled first, so that a task sorts the rows of one day or the days of one
    group, never all rows of a busy group.  Values of ``at`` are distinct within a group.
    """
    keys = [*group, day]
    renamed = [F.col(c).alias(f"__{c}") for c in keys]
    before = (df.groupBy(*keys).agg(F.sum(value).alias("__total"))
              .withColumn("__before", F.sum("__total").over(
                  Window.partitionBy(*group).orderBy(day)) - F.col("__total"))
              .select(*renamed, "__before"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys]
    within = F.sum(value).over(Window.partitionBy(*keys).orderBy(at))
    return df.join(before, same).select(*df.columns, (F.col("__before") + within).alias(name))


def stockout_periods(header_first: DataFrame, txn_first: DataFrame) -> DataFrame:
    """Every stretch of time in which a location's stock of a SKU was zero or below.

    Outbound rows move their quantity out, all others move it as stored; rows of one moment
    take effect together.  A stock-out that lasts has no end.  Each moment tells by itself
    whether it starts or ends a stock-out, and the number of starts so far names the stretch.
    """
    quantity = F.coalesce("quantity", F.lit(0)).cast("bigint")
    moves = (txn_first.where("transaction_date IS NOT NULL")
             .groupBy("inventory_id", "sku", "transaction_date")
             .agg(F.sum(F.when(is_outbound(), -quantity).otherwise(quantity)).alias("moved")))
    item = ["location_id", "sku"]
    moments = (skew_split_join(moves, header_first.select("inventory_id", "location_id"),
                               "inventory_id")
               .groupBy(*item, "transaction_date").agg(F.sum("moved").alias("moved"))
               .withColumn("day", utc_date("transaction_date")))
    moments = running_total(moments.withColumn("one", F.lit(1)), item, "day",
                            "transaction_date", "one", "moment")
    stock = running_total(moments, item, "day", "transaction_date", "moved", "stock")
    is_first = F.col("moment") == 1
    out, was_out = F.col("stock") <= 0, F.col("stock") - F.col("moved") <= 0
    marked = (stock.withColumn("starts", (out & (is_first | ~was_out)).cast("int"))
              .withColumn("ends", ~out & was_out & ~is_first))
    at = F.col("transaction_date")
    return (running_total(marked, item, "day", "transaction_date", "starts", "stretch")
            .where("stretch > 0").groupBy(*item, "stretch")
            .agg(F.min(F.when(F.col("starts") == 1, at)).alias("started_at"),
                 F.min(F.when(F.col("ends"), at)).alias("ended_at"),
                 F.min(F.when(out, F.col("stock"))).alias("lowest_stock"))
            .drop("stretch"))
