"""Nearest neighbours of vectors by a permutation index.

Every vector is described by the order in which it sees a fixed set of pivots.
The inverted file of a pivot lists the vectors with the place that the pivot
has in their order.  A query adds up the differences in place over its own
nearest pivots (the footrule distance), and the best of that ranking are
compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.staging import table

#: Vectors per block of the index, and queries that meet a block together.
BLOCK_ROWS = 32_768
QUERY_ROWS = 1_024


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def once_each(rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` with every id once; of different vectors under one id, the first by components stays."""
    if rows["id"].is_unique:
        return rows
    return rows.assign(parts=rows["v"].map(tuple)).sort_values(["id", "parts"]).drop_duplicates("id")


def permutation_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Place of each pivot (row) in the order in which each vector (column) sees the pivots, nearest first."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
    return np.ascontiguousarray(places.T)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray,
                 longest: float, k: int, near_pivots: int, share: float, least: int) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each query."""
    room = np.sqrt(np.maximum(0.0, longest - (vectors ** 2).sum(axis=1)))
    files = permutation_places(np.column_stack([vectors, room]), pivots)
    own = permutation_places(np.column_stack([queries, np.zeros(len(queries))]), pivots)
    taken = min(len(ids), max(least, math.ceil(share * len(ids))))
    found = []
    for number, (query_id, query) in enumerate(zip(query_ids, queries)):
        footrule = np.zeros(len(ids), np.int32)
        for place, pivot in enumerate(np.argsort(own[:, number])[:near_pivots]):
            footrule += np.abs(files[pivot] - np.int16(place))
        near = np.argpartition(footrule, taken - 1)[:taken]
        near = near[ids[near] != query_id]
        if len(near) > k:
            rough = vectors[near] @ query
            near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * longest]
        score = (vectors[near] * query).sum(axis=1)  # the same order of additions for every row, so that ties are exact
        best = np.lexsort([ids[near], -score])[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", n_pivots: int = 128, near_pivots: int = 64, share: float = 0.4,
                    least: int = 2048) -> DataFrame:
    """For each query row its ``k`` nearest other rows by inner product.

    All vectors are indexed, in blocks.  The pivots are a bounded sample of
    ``n_pivots`` vectors, the first by a hash of their ids.  In each block the
    best ``share`` of vectors by footrule distance, ``least`` at least, is
    compared exactly.  Vectors may differ in length: one more coordinate makes
    them equally long for the index without changing inner products.

    Returns ``query_id``, ``rank`` from 1, the id as ``vec_id``, and ``score``;
    ties go to the smaller id.  Repeated ids count once.  Rows with a null id,
    and vectors that are null, zero, not finite or of another than the most
    common size, take no part.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
        is_query.alias("is_query"))
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    rows = rows.where(F.size("v") == size)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(n_pivots).select("v").toPandas()["v"]
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    longest, total, asked = rows.agg(F.max(length), F.count("*"), F.count_if("is_query")).first()
    blocks, chunks = max(1, math.ceil(total / BLOCK_ROWS)), max(1, math.ceil(asked / QUERY_ROWS))
    pivots = np.array([np.append(v, math.sqrt(max(0.0, longest - v @ v))) for v in map(np.asarray, sample)]).reshape(-1, size + 1)

    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if index.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index, queries = once_each(index), once_each(queries)  # rows of one id are dealt alike
        return search_block(index["id"].to_numpy(), np.stack(index["v"]), queries["id"].to_numpy(),
                            np.stack(queries["v"]), pivots, longest, k, near_pivots, share, least)

    def dealt(to: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(to)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = rows.select("id", "v", dealt(blocks).alias("block"), every(chunks).alias("chunk"))
    queries = rows.where("is_query").select("id", "v", dealt(chunks).alias("chunk"), every(blocks).alias("block"))
    found = (index.groupBy("block", "chunk").cogroup(queries.groupBy("block", "chunk"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
