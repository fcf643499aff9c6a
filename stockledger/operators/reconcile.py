"""Reconciliation of two versions of a keyed table (feed against table, or
table against snapshot): which ids were added, removed, changed or kept, and
which columns differ.

Rows of both sides are brought together by id once.  Whole rows are compared
first, which settles every id that didn't change.  Only the rows of changed ids
are then split into columns; a value held by one side only marks its column as
changed.  Values are compared in full (NULL equal to NULL), never through
hashes, and no id's rows are collected into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import TimestampType

BOTH = 3


def _side(df: DataFrame, key: str, columns: list[str], side: int) -> DataFrame:
    # Text of a timestamp depends on the session's time zone; its microseconds don't.
    times = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
    return df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"),
        *[(F.unix_micros(c) if c in times else F.col(c)).cast("string").alias(f"v{i}")
          for i, c in enumerate(columns)], F.lit(side).alias("side"))


def reconcile(source: DataFrame, target: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key of either side: added (source only), removed (target only), unchanged, changed."""
    values = [f"v{i}" for i in range(len(columns))]
    # The grouping and window below all use this one distribution by key.
    rows = _side(source, key, columns, 1).unionByName(
        _side(target, key, columns, 2)).repartition("key")
    whole = rows.groupBy("key", *values).agg(F.bit_or("side").alias("sides"))
    own = Window.partitionBy("key")
    judged = (whole.withColumn("present", F.bit_or("sides").over(own))
              .withColumn("differs", F.max(F.col("sides") != BOTH).over(own)))
    changed = (F.col("present") == BOTH) & F.col("differs")
    facts = F.array(*[F.struct(F.lit(i).alias("at"), F.col(v).alias("value"))
                      for i, v in enumerate(values)])
    nothing = F.array(F.struct(F.lit(-1).alias("at"), F.lit(None).cast("string").alias("value")))
    per_value = (judged.select("key", "present", "differs", "sides",
                               F.explode(F.when(changed, facts).otherwise(nothing)).alias("f"))
                 .groupBy("key", "present", "differs", "f.at", "f.value")
                 .agg(F.bit_or("sides").alias("sides")))
    per_key = per_value.groupBy("key", "present", "differs").agg(
        *[F.max((F.col("at") == i) & (F.col("sides") != BOTH)).alias(f"d{i}")
          for i in range(len(columns))])
    status = (F.when(F.col("present") == 1, "added").when(F.col("present") == 2, "removed")
              .when(F.col("differs"), "changed").otherwise("unchanged"))
    names = F.array_compact(F.array(*[F.when(F.col(f"d{i}"), F.lit(c))
                                      for i, c in enumerate(columns)]))
    return per_key.select(F.col("key").alias(key), status.alias("status"),
                          names.alias("changed_columns"))
