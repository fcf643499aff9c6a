"""Analytic reports: sketches, rankings, samples, outliers, sessions and forecasts.

Ordered computations (ranks, running sums, sessions, samples) are arranged
so that no task ever holds one whole hot group: per-group work runs over
pre-aggregated rows, salted partial results, or bounded time chunks.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window, functions as F

from stockledger.functions.dates import utc_date, utc_month
from stockledger.operators.joins import skew_split_join
from stockledger.session import cut_lineage

VALUE_TOTAL = "decimal(22,2)"


def preview(df: DataFrame, n: int = 20, keys: list[str] | None = None) -> DataFrame:
    """First ``n`` rows ordered by ``keys`` then every other column (NULLs first)."""
    keys = keys or []
    order = [F.col(c).asc_nulls_first() for c in keys + [c for c in df.columns if c not in keys]]
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: list[str], order: list, n: int,
                    salt_col: str, salts: int = 32) -> DataFrame:
    """Rows ranked 1..n per group by ``order``, with a ``rank`` column.

    Two-phase: rank within (group, salt) buckets, keep the top ``n`` of each,
    then rank those few candidates per group.  A group with many rows is
    spread over ``salts`` tasks in the first phase.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(salt_col), F.lit(salts)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    candidates = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= n)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(w2).cast("int"))
            .where(F.col("rank") <= n).drop("__salt", "__r"))


def top_skus_per_month(txn: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SKUs with the highest value per month (ties by SKU ascending)."""
    per_sku = (txn.groupBy(utc_month("transaction_date").alias("txn_month"), "sku")
               .agg(F.sum("total_value").cast(VALUE_TOTAL).alias("total_value"),
                    F.count(F.lit(1)).alias("transaction_count")))
    ranked = top_n_per_group(per_sku, ["txn_month"],
                             [F.col("total_value").desc_nulls_last(), F.col("sku").asc()],
                             n, salt_col="sku")
    return ranked.select("txn_month", "rank", "sku", "total_value", "transaction_count")


def ranked_cumulative_sum(df: DataFrame, value: str, tiebreak: str,
                          partitions: int | None = None) -> DataFrame:
    """Rank rows by ``value`` descending (ties by ``tiebreak``) with a running total.

    A distributed prefix sum: range-partition by the ranking order, total each
    partition, turn the (few) partition totals into offsets, then add each
    row's in-partition running sum to its partition's offset.  No task sees
    more than one range partition, and the frame also carries the grand total.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(value).desc(), F.col(tiebreak).asc()]
    ranged = (df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id()))
    ranged = cut_lineage(ranged, spark)
    totals = ranged.groupBy("__pid").agg(F.sum(value).alias("__ptotal"),
                                         F.count(F.lit(1)).alias("__pcount"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    offsets = totals.select(
        "__pid",
        F.coalesce(F.sum("__ptotal").over(before), F.lit(0)).alias("__voff"),
        F.coalesce(F.sum("__pcount").over(before), F.lit(0)).alias("__roff"),
        F.sum("__ptotal").over(whole).alias("grand_total"))
    w = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(F.broadcast(offsets), "__pid")
            .withColumn("running_total", F.sum(value).over(w) + F.col("__voff"))
            .withColumn("value_rank", (F.row_number().over(Window.partitionBy("__pid")
                                                           .orderBy(*order))
                                       + F.col("__roff")).cast("int"))
            .drop("__pid", "__voff", "__roff"))


def abc_classification(txn_first: DataFrame, a_share: float = 0.80,
                       b_share: float = 0.95) -> DataFrame:
    """ABC classes of SKUs by cumulative share of positive transaction value."""
    per_sku = txn_first.groupBy("sku").agg(F.sum("total_value").cast(VALUE_TOTAL)
                                           .alias("sku_value"))
    positive = ranked_cumulative_sum(per_sku.where(F.col("sku_value") > 0), "sku_value", "sku")
    share = F.col("running_total").cast("double") / F.col("grand_total").cast("double")
    cls = (F.when(F.col("running_total") <= F.col("grand_total") * F.lit(Decimal(str(a_share))), "A")
           .when(F.col("running_total") <= F.col("grand_total") * F.lit(Decimal(str(b_share))), "B")
           .otherwise("C"))
    ranked = positive.select("sku", "sku_value", "value_rank", share.alias("cum_share"),
                             cls.alias("abc_class"))
    rest = (per_sku.where(~(F.col("sku_value") > 0) | F.col("sku_value").isNull())
            .select("sku", "sku_value", F.lit(None).cast("int").alias("value_rank"),
                    F.lit(None).cast("double").alias("cum_share"), F.lit("C").alias("abc_class")))
    return ranked.unionByName(rest)


def approx_distinct_skus(header: DataFrame, txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Pairs and estimated distinct SKUs per header location and transaction month.

    Each (inventory id, month) first becomes an HLL sketch of its SKUs and a
    row count; sketches are unioned per location after the header join, so
    the join sees one row per id and month and a hot id costs nothing extra.
    """
    lg = max(4, min(21, math.ceil(math.log2((1.04 / rsd) ** 2))))
    per_id = (txn.groupBy("inventory_id", utc_month("transaction_date").alias("txn_month"))
              .agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("sku", lg).alias("sk")))
    joined = header.select("inventory_id", "location_id").join(per_id, "inventory_id")
    return (joined.groupBy("location_id", "txn_month")
            .agg(F.sum("n").cast("bigint").alias("transaction_count"),
                 F.hll_union_agg("sk", True).alias("sk"))
            .select("location_id", "txn_month", "transaction_count",
                    F.hll_sketch_estimate("sk").alias("distinct_skus")))


def approx_value_quantiles(txn: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line value per month (values from the data)."""
    q = F.percentile_approx("total_value", [0.5, 0.9, 0.99], accuracy)
    return (txn.groupBy(utc_month("transaction_date").alias("txn_month"))
            .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
            .select("txn_month", "row_count",
                    *[F.col("q")[i].cast("double").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_top_skus(feed: DataFrame, support: float = 0.01) -> DataFrame:
    """SKUs in at least ``support`` of the non-NULL-SKU rows, with their counts.

    Counts come from a partial-then-final aggregation per SKU (exact, so well
    inside any error bound); the row total is a scalar subquery over those
    counts, which reuses their shuffle instead of scanning the feed again.
    """
    counts = (feed.where(F.col("sku").isNotNull())
              .groupBy("sku").agg(F.count(F.lit(1)).alias("est_rows")))
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(support))


def price_outliers(txn: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows whose unit price is more than ``threshold`` away from their SKU's median.

    Medians are exact: prices are first counted per (SKU, price), then the
    weighted median per SKU works over distinct prices only.
    """
    priced = txn.where(F.col("unit_price") > 0)
    per_price = priced.groupBy("sku", "unit_price").agg(F.count(F.lit(1)).alias("w"))
    w = Window.partitionBy("sku").orderBy("unit_price")
    whole = Window.partitionBy("sku")
    cum = (per_price.withColumn("__to", F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("__n", F.sum("w").over(whole)))
    lo_rank = F.floor((F.col("__n") + 1) / 2)
    hi_rank = F.floor(F.col("__n") / 2) + 1
    from_rank = F.col("__to") - F.col("w") + 1
    median = (cum.groupBy("sku")
              .agg(F.min(F.when((from_rank <= lo_rank) & (F.col("__to") >= lo_rank),
                                F.col("unit_price"))).alias("lo"),
                   F.min(F.when((from_rank <= hi_rank) & (F.col("__to") >= hi_rank),
                                F.col("unit_price"))).alias("hi"))
              .select("sku", ((F.col("lo") + F.col("hi")) / 2).cast("decimal(11,3)")
                      .alias("sku_median")))
    j = skew_split_join(priced.select("transaction_id", "sku", "unit_price"), median, "sku")
    dev = (F.col("unit_price") - F.col("sku_median")).cast("double") / \
        F.col("sku_median").cast("double")
    return (j.where(F.abs(F.col("unit_price") - F.col("sku_median"))
                    > F.col("sku_median") * F.lit(threshold))
            .select("transaction_id", "sku", "unit_price", "sku_median", dev.alias("deviation")))


def header_activity_sessions(feed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of transactions per inventory id separated by gaps over ``gap_minutes``.

    Rows of one id in the same stretch of ``gap_minutes`` always share a session, so they are
    first added up; only these sums are sorted by id.  The rows are dealt over a fixed number
    of partitions (``spark.sql.shuffle.partitions``): they are narrow, and adaptive execution
    would join many partitions into one large sort.
    """
    gap = gap_minutes * 60_000_000
    parts = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t = F.unix_micros("transaction_date")
    stretches = (feed.where(F.col("inventory_id").isNotNull()
                            & F.col("transaction_date").isNotNull())
                 .select("inventory_id", "quantity", t.alias("t"),
                         (t - F.pmod(t, F.lit(gap))).alias("stretch"))
                 .repartition(parts, "inventory_id", "stretch")
                 .groupBy("inventory_id", "stretch")
                 .agg(F.min("t").alias("s"), F.max("t").alias("e"),
                      F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("q")))
    w = Window.partitionBy("inventory_id").orderBy("s")
    return (stretches.repartition(parts, "inventory_id")
            .withColumn("__new", F.coalesce(F.col("s") - F.lag("e").over(w) > gap,
                                            F.lit(True)).cast("int"))
            .withColumn("__g", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("inventory_id", "__g")
            .agg(F.timestamp_micros(F.min("s")).alias("session_start"),
                 F.timestamp_micros(F.max("e")).alias("session_end"),
                 F.sum("rows").alias("rows"), F.sum("q").alias("quantity_sum"))
            .drop("__g"))


def audit_sample(pairs: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 17,
                 buckets: int = 1 << 16) -> DataFrame:
    """Exactly ceil(fraction * n) uniformly drawn rows from each stratum of n rows.

    Every row gets a uniform random key, frozen by a checkpoint so a retried
    task cannot redraw it.  A histogram of keys per stratum finds the bucket
    holding the k-th smallest key: rows in lower buckets are taken whole and
    only that one bucket per stratum is ranked.  No stratum is sorted whole.
    """
    spark = pairs.sparkSession
    keyed = cut_lineage(pairs.withColumn("__u", F.rand(seed))
                        .withColumn("__id", F.monotonically_increasing_id()), spark)
    keyed = keyed.withColumn("__b", F.least((F.col("__u") * buckets).cast("int"),
                                            F.lit(buckets - 1)))
    hist = keyed.groupBy(stratum, "__b").agg(F.count(F.lit(1)).alias("__c"))
    wb = Window.partitionBy(stratum).orderBy("__b")
    upto = wb.rowsBetween(Window.unboundedPreceding, 0)
    hist = (hist.withColumn("__through", F.sum("__c").over(upto))
            .withColumn("stratum_rows", F.sum("__c").over(Window.partitionBy(stratum)))
            .withColumn("__k", F.ceil(F.col("stratum_rows") * F.lit(fraction)).cast("bigint")))
    cut = (hist.where((F.col("__through") >= F.col("__k"))
                      & (F.col("__through") - F.col("__c") < F.col("__k")))
           .select(F.col(stratum).alias("__s"), F.col("__b").alias("__cut"),
                   (F.col("__k") - (F.col("__through") - F.col("__c"))).alias("__need"),
                   "stratum_rows"))
    tagged = keyed.join(cut, keyed[stratum].eqNullSafe(cut["__s"])).drop("__s")
    whole = tagged.where(F.col("__b") < F.col("__cut"))
    border = tagged.where(F.col("__b") == F.col("__cut"))
    wr = Window.partitionBy(stratum).orderBy("__u", "__id")
    border = (border.withColumn("__r", F.row_number().over(wr))
              .where(F.col("__r") <= F.col("__need")))
    cols = pairs.columns + ["stratum_rows"]
    return whole.select(*cols).unionByName(border.select(*cols))


def demand_forecast(header_first: DataFrame, txn_first: DataFrame,
                    weights=(3.0, 2.0, 1.0)) -> DataFrame:
    """Next month's quantity per location and SKU by a weighted moving average.

    Monthly net quantity per (location, SKU) is laid on a gap-free month axis
    (months without movement count as zero) up to the last month in the data;
    the forecast for the following month weights the latest months by
    ``weights`` (newest first).  Series are one row per month, so each window
    is bounded by the number of months.
    """
    monthly = (txn_first.join(header_first.select("inventory_id", "location_id"), "inventory_id")
               .groupBy("location_id", "sku",
                        F.trunc(utc_date("transaction_date"), "month").alias("month"))
               .agg(F.sum("quantity").cast("bigint").alias("quantity")))
    monthly = cut_lineage(monthly)
    last = monthly.agg(F.max("month")).scalar()
    spans = (monthly.groupBy("location_id", "sku").agg(F.min("month").alias("first_month"))
             .select("location_id", "sku",
                     F.explode(F.sequence("first_month", last, F.expr("interval 1 month")))
                     .alias("month")))
    series = (spans.join(monthly, ["location_id", "sku", "month"], "left")
              .withColumn("quantity", F.coalesce("quantity", F.lit(0))))
    w = Window.partitionBy("location_id", "sku").orderBy("month")
    lags = [F.lag("quantity", i).over(w) for i in range(len(weights))]
    num = sum((F.coalesce(l, F.lit(0)) * F.lit(wt)) for l, wt in zip(lags, weights))
    den = sum((F.when(l.isNotNull(), F.lit(wt)).otherwise(F.lit(0.0)))
              for l, wt in zip(lags, weights))
    scored = (series.withColumn("forecast_quantity", num / den)
              .withColumn("history_months", F.count(F.lit(1)).over(
                  w.rowsBetween(Window.unboundedPreceding, 0)))
              .where(F.col("month") == last))
    return scored.select("location_id", "sku",
                         F.date_format(F.add_months("month", 1), "yyyy-MM").alias("forecast_month"),
                         F.col("history_months").cast("bigint").alias("history_months"),
                         F.col("quantity").alias("last_month_quantity"),
                         F.round("forecast_quantity", 3).alias("forecast_quantity"))
