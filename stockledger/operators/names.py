"""Finds items whose names are the same or nearly so.

Names are compared by their parts, the runs of three characters in them.  Two names that share
most of their parts also share one of the few rarest parts of each, so only names that meet
under such a part are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stockledger.operators.joins import skew_split_join

PART_LENGTH = 3


def comparable_name(name) -> Column:
    """Lower-case name with single spaces inside and none around it."""
    return F.trim(F.regexp_replace(F.lower(name), r"[\s\p{Z}]+", " "))


def name_parts(name) -> Column:
    """The distinct runs of three characters; a shorter name is its own only part."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - (PART_LENGTH - 1), F.lit(1)))
    return F.array_distinct(F.transform(
        starts, lambda i: F.substring(name, i, F.lit(PART_LENGTH))))


def rarest_first(names: DataFrame) -> DataFrame:
    """Each distinct ``name`` with its ``parts``, the rarest first, and their number."""
    parts = names.select("name", F.explode(name_parts("name")).alias("part"))
    counts = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    return (skew_split_join(parts, counts, "part").groupBy("name")
            .agg(F.sort_array(F.collect_list(F.struct("n", "part"))).alias("counted"))
            .select("name", F.col("counted.part").alias("parts"),
                    F.size("counted").alias("size")))


def similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different ``name`` values whose parts overlap by ``threshold`` or more.

    A name can miss only so many parts of a similar one, so one of its rarest parts, one more
    than that, is shared.  Names meet by part and number of parts; a pair counts where it meets
    first.
    """
    # The margin keeps rounding from leaving out a part; pairs are checked exactly below.
    least = F.ceil(F.col("size") * F.lit(threshold) - F.lit(1e-9)).cast("int")
    rare = (rarest_first(names)
            .withColumn("rare", F.slice("parts", F.lit(1), F.col("size") - least + 1))
            .withColumn("least", F.greatest(least, F.lit(1))))
    placed = rare.withColumn("part", F.explode("rare"))
    longer = placed.withColumn("other_size", F.explode(F.sequence("least", "size"))).alias("a")
    met = longer.join(placed.alias("b"),
                      (F.col("a.part") == F.col("b.part"))
                      & (F.col("a.other_size") == F.col("b.size"))
                      & ((F.col("a.size") > F.col("b.size")) | (F.col("a.name") < F.col("b.name"))))
    first_place = F.get(F.array_intersect("a.rare", "b.rare"), F.lit(0)) == F.col("a.part")
    shared = F.size(F.array_intersect("a.parts", "b.parts"))
    return (met.where(first_place)
            .select(F.col("a.name").alias("name"), F.col("b.name").alias("other_name"),
                    (shared / (F.col("a.size") + F.col("b.size") - shared)).alias("similarity"))
            .where(F.col("similarity") >= threshold))


def similar_item_names(master: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of SKUs in an item master whose names overlap by ``threshold`` or more.

    Equal names pair up as well; items without a name don't.  Names are compared once each,
    however many items carry them.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    items = (master.select("sku", "product_name", comparable_name("product_name").alias("name"))
             .where("name != ''"))
    pairs = similar_names(items.select("name").distinct(), threshold)
    one, other = items.alias("x"), items.alias("y")
    equal = (one.join(other, (F.col("x.name") == F.col("y.name"))
                      & (F.col("x.sku") < F.col("y.sku")))
             .select(F.struct("x.sku", "x.product_name").alias("a"),
                     F.struct("y.sku", "y.product_name").alias("b"),
                     F.lit(1.0).alias("similarity")))
    near = (pairs.join(one, pairs["name"] == F.col("x.name"))
            .join(other, F.col("other_name") == F.col("y.name"))
            .select(F.struct("x.sku", "x.product_name").alias("a"),
                    F.struct("y.sku", "y.product_name").alias("b"), "similarity")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity"))
    return equal.unionByName(near).select(
        F.col("a.sku").alias("sku_a"), F.col("b.sku").alias("sku_b"),
        F.col("a.product_name").alias("name_a"), F.col("b.product_name").alias("name_b"),
        "similarity")
