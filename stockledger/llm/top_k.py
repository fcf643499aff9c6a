"""Exact search for the vectors with the largest inner products.

Every query meets every other vector, in blocks.  A block of vectors is stored by component:
each component's postings are the vectors in which it isn't zero.  Component by component,
the queries' weights are multiplied into one dense table of scores; a partition of each
query's scores then gives its best, and the blocks' bests are merged.

Components are integers (the floor of ``scale`` times the stored value).  Vectors that are
null, or hold a null or non-finite component, take no part; shorter vectors count as zero in
the components they lack.  Equal vectors are separate results, and ties go to the smaller id.  A query that stands in
several rows is asked once, by the least of its vectors.
An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.llm.tables import read_table, stored

QUERIES_AT_ONCE = 1024
VECTORS_AT_ONCE = 8192
RESULT = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and the integer ``weights`` of each vector that takes part."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("embedding").isNotNull() & good).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        .alias("weights"))


def dense(weights: pd.Series, width: int) -> np.ndarray:
    table = np.zeros((len(weights), width), np.int64)
    for row, own in zip(table, weights, strict=True):
        row[:len(own)] = own
    return table


def accumulate(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Scores by vector and query, gathered one component after the other."""
    scores = np.zeros((len(vectors), len(queries)), np.int64)
    for component, weights in enumerate(queries.T):
        postings = np.flatnonzero(vectors[:, component])
        asking = np.flatnonzero(weights)
        if len(postings) and len(asking):
            products = np.multiply.outer(vectors[postings, component], weights[asking])
            if len(postings) == len(vectors) and len(asking) == len(weights):
                scores += products
            else:
                scores[np.ix_(postings, asking)] += products
    return scores


def best_in_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best of the block's vectors, itself left out."""
    vectors = vectors.sort_values("vec_id", ignore_index=True)
    width = max([0, *map(len, queries["weights"]), *map(len, vectors["weights"])])
    scores = accumulate(dense(vectors["weights"], width), dense(queries["weights"], width))
    ids, found = vectors["vec_id"].to_numpy(), []
    for query, own in zip(queries["query_id"], scores.T, strict=True):
        others = np.flatnonzero(ids != query)
        own = own[others]
        if len(own) > k:
            least = np.partition(own, len(own) - k)[len(own) - k]
            over, level = np.flatnonzero(own > least), np.flatnonzero(own == least)
            kept = np.concatenate([over, level[:k - len(over)]])
        else:
            kept = np.arange(len(own))
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[others[kept]],
                                   "score": own[kept]}))
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return pd.concat([empty, *found])


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best other vectors of each vector for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and integer ``weights``.
    """
    vectors = stored(vectors, "vectors")
    asked = vectors.where(is_query).groupBy("vec_id").agg(F.min("weights").alias("weights"))
    query_blocks = max(1, math.ceil(asked.count() / QUERIES_AT_ONCE))
    vector_blocks = max(1, math.ceil(vectors.count() / VECTORS_AT_ONCE))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = asked.select(F.col("vec_id").alias("query_id"), "weights",
                           block(query_blocks).alias("q"), every(vector_blocks).alias("v"))
    others = vectors.select("vec_id", "weights", block(vector_blocks).alias("v"),
                            every(query_blocks).alias("q"))
    best = queries.groupBy("q", "v").cogroup(others.groupBy("q", "v")).applyInPandas(
        lambda a, b: best_in_block(a, b, k), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best matches of every hundredth vector among all the others."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return search(vectors, F.col("vec_id") % 100 == 0)
