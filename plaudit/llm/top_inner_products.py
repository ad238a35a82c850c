"""Exact top-k search by inner product over tiles of queries and vectors.

Queries and vectors are dealt to blocks of bounded size.  Each pair of blocks is
one tile: a matrix product and a partial selection of every query's best rows.
The short lists of a query are then merged in a tree, a few lists at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Average rows of a block, and lists merged at once.
QUERY_BLOCK, VECTOR_BLOCK, FAN_IN = 512, 4096, 16


def integer_vectors(vectors: DataFrame, vector_col: str, id_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector``: each component x as floor(scale * x).

    Rows without an id or whose vector is null, empty, or holds a null, NaN or
    infinite component take no part.
    """
    valid = F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    usable = F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & F.coalesce(valid, F.lit(False))
    return vectors.where(usable).select(
        F.col(id_col).alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner products of all rows of whole numbers, as 64-bit integers.

    Matrix products of floats are exact up to 2**53; the pairs that may exceed
    it are computed again with integers of any size.  Products beyond 64 bits
    become the nearest number that fits.
    """
    products = left @ right.T
    sizes = np.abs(left).max(axis=1, initial=0) * left.shape[1], np.abs(right).max(axis=1, initial=0)
    if sizes[0].max(initial=0) * sizes[1].max(initial=0) < 2**53:
        return products.astype(np.int64)
    limits = np.iinfo(np.int64)
    large = np.outer(*sizes) >= 2**53
    exact = np.where(large, 0, products).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    for row in np.flatnonzero(large.any(axis=1)):
        columns = np.flatnonzero(large[row])
        sums = whole(right[columns]) @ whole(left[row])
        exact[row, columns] = [min(max(each, limits.min + 1), limits.max) for each in sums]
    return exact


def best_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> pd.DataFrame:
    """Each query's ``k`` highest scores in one tile, its own id left out, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    own = np.iinfo(np.int64).min
    scores = exact_products(queries, vectors)
    scores[query_ids[:, None] == ids] = own
    if len(ids) > k:
        least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
    else:
        least = np.full(len(query_ids), own)
    found = []
    for query_id, row, limit in zip(query_ids, scores, least):
        above = np.flatnonzero(row > limit)
        level = np.flatnonzero(row == limit)[: k - len(above)] if limit > own else above[:0]
        chosen = np.concatenate([above, level])
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[chosen], "score": row[chosen]}))
    return pd.concat(found).astype("int64")


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best rows.

    ``is_query`` marks the queries among ``vectors``; every row with another id
    is a candidate if its vector has the query's length.  Repeated candidate
    rows count each, a repeated query id is asked once, an empty table gives an
    empty result, and columns other than the two named are ignored.
    """
    rows = integer_vectors(vectors, vector_col, id_col, scale)
    queries = integer_vectors(vectors.where(is_query), vector_col, id_col, scale).dropDuplicates(["id"])
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    vector_blocks = -(-vectors.count() // VECTOR_BLOCK) or 1

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Rows in their own block, once for each block of the other side."""
        return frame.select(
            "id",
            "vector",
            F.size("vector").alias("width"),
            F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    def tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "part": []}, dtype="int64")
        best = best_in_tile(
            left["id"].to_numpy(),
            np.stack(left["vector"].to_numpy()),
            right["id"].to_numpy(),
            np.stack(right["vector"].to_numpy()),
            k,
        )
        return best.assign(part=right["v"].iat[0])

    keys = ["width", "q", "v"]
    lists = (
        dealt(queries, "q", query_blocks, "v", vector_blocks)
        .groupBy(*keys)
        .cogroup(dealt(rows, "v", vector_blocks, "q", query_blocks).groupBy(*keys))
        .applyInPandas(tile, "query_id long, vec_id long, score long, part long")
    )
    best_first = [F.desc("score"), "vec_id"]
    while vector_blocks > FAN_IN:
        vector_blocks = -(-vector_blocks // FAN_IN)
        lists = lists.withColumn("part", F.floor(F.col("part") / FAN_IN))
        merged = Window.partitionBy("query_id", "part").orderBy(*best_first)
        lists = lists.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k).drop("rank")
    last = Window.partitionBy("query_id").orderBy(*best_first)
    return lists.select("query_id", F.row_number().over(last).alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
