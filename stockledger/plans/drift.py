"""Notices landing batches whose numbers are distributed unlike those of earlier batches.

Each batch is summarized once, by a quantile sketch for each column, in a table that is kept.
Later runs read only batches that landed since; what came before is merged from the sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DecimalType

from stockledger.session import fresh_namespace
from stockledger.sources.feeds import read_table
from stockledger.sources.tables import append_table, qualified

WATCHED_COLUMNS = ["quantity", "unit_price"]
# Sketches of this size place a value within about 0.15 % of its true rank.
SKETCH_SIZE = 4096
# Distributions are compared at this many evenly spaced ranks.
RANKS = 500
# Baselines are merged for this many batches in a row at a time.
BLOCK = 512
BELOW_ALL_NUMBERS = -(1 << 63)


def as_whole_number(field) -> Column:
    """An integer or decimal column in units of its last digit; NULL is below every number."""
    digits = field.dataType.scale if isinstance(field.dataType, DecimalType) else 0
    units = (F.col(field.name) * F.lit(10 ** digits)).cast("bigint")
    return F.coalesce(units, F.lit(BELOW_ALL_NUMBERS))


def summarize_batches(feed: DataFrame, columns=WATCHED_COLUMNS) -> DataFrame:
    """Row count and quantile sketch per ``batch_id`` and column, in one pass."""
    summaries = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        *[F.kll_sketch_agg_bigint(as_whole_number(feed.schema[c]), SKETCH_SIZE).alias(c)
          for c in columns])
    by_column = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             F.col(c).alias("sketch")) for c in columns]))
    return (summaries.select("batch_id", "batch_rows", by_column.alias("s"))
            .select("batch_id", "s.column_name", "batch_rows", "s.sketch"))


def with_baselines(summaries: DataFrame) -> DataFrame:
    """Summaries with row count and merged sketch of all batches before each one.

    Batches are split into blocks of successive ones.  What came before a block is merged once,
    from one sketch a block, and stands in front of its batches, so blocks are independent.
    """
    key = ["column_name", "batch_id"]
    earlier = (Window.partitionBy("column_name").orderBy("batch_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    order = summaries.select(
        *key, F.coalesce(F.sum("batch_rows").over(earlier), F.lit(0)).alias("baseline_rows"),
        F.floor(F.count(F.lit(1)).over(earlier) / BLOCK).alias("block"))
    placed = summaries.join(order, key)
    blocks = placed.groupBy("column_name", "block").agg(
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    earlier_blocks = (Window.partitionBy("column_name").orderBy("block")
                      .rowsBetween(Window.unboundedPreceding, -1))
    fronts = blocks.select("column_name", "block", F.kll_merge_agg_bigint("sketch", SKETCH_SIZE)
                           .over(earlier_blocks).alias("sketch")).where("block > 0")
    in_block = (Window.partitionBy("column_name", "block").orderBy(F.asc_nulls_first("batch_id"))
                .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.unionByName(fronts, allowMissingColumns=True)
            .withColumn("baseline", F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).over(in_block))
            .where("batch_id IS NOT NULL"))


def largest_gap(own: Column, baseline: Column) -> Column:
    """Largest difference of the counts at or below any value, for two equally long arrays."""
    steps = F.array_sort(F.concat(
        F.transform(own, lambda v: F.struct(v.alias("value"), F.lit(1).alias("step"))),
        F.transform(baseline, lambda v: F.struct(v.alias("value"), F.lit(-1).alias("step")))))
    start = F.struct(F.lit(None).cast("bigint").alias("value"), F.lit(0).alias("gap"),
                     F.lit(0).alias("most"))

    def walk(state: Column, step: Column) -> Column:
        # The gap counts once all steps at a value are taken.
        passed = F.when(state["value"] < step["value"],
                        F.greatest(state["most"], F.abs(state["gap"]))).otherwise(state["most"])
        return F.struct(step["value"].alias("value"), (state["gap"] + step["step"]).alias("gap"),
                        passed.alias("most"))

    return F.aggregate(steps, start, walk, lambda state: state["most"])


def distances(summaries: DataFrame) -> DataFrame:
    """Distance of each batch from all batches before it, from their summaries alone.

    It is the largest difference between the two shares of rows at or below a value.
    """
    ranks = F.array(*[F.lit((i + 0.5) / RANKS) for i in range(RANKS)])
    apart = largest_gap(F.kll_sketch_get_quantile_bigint("sketch", ranks),
                        F.kll_sketch_get_quantile_bigint("baseline", ranks)) / RANKS
    return with_baselines(summaries).select(
        "batch_id", "column_name", "batch_rows", "baseline_rows",
        F.when(F.col("baseline_rows") > 0, apart).alias("distance"))


def batch_drift(spark: SparkSession, feed: DataFrame, summary_table: str) -> DataFrame:
    """Distance of every batch from the batches before it; only new batches are read.

    Summaries are kept in ``summary_table``, which the first run creates.  Batches land in the
    order of their ids, so those above the last summarized one are new; the filter reaches the
    scan.  Rows without a batch id are left out.
    """
    new = feed.where("batch_id IS NOT NULL")
    if spark.catalog.tableExists(summary_table.replace("`", "")):
        last = spark.table(summary_table).agg(F.max("batch_id")).first()[0]
        if last is not None:
            new = new.where(F.col("batch_id") > last)
    append_table(spark, summarize_batches(new), summary_table)
    return distances(spark.table(summary_table))


def batch_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each batch's quantities and prices are distributed from earlier batches'."""
    return batch_drift(spark, read_table(spark, data_dir, "txn_feed"),
                       qualified(fresh_namespace(spark, "drift"), "batch_summary"))
