"""Products that a reviewer is likely to review next, learned from who reviewed what.

Reviewers and products get short vectors whose inner product is near 1 where a
review exists and near 0 elsewhere (matrix factorization from implicit feedback, by
alternating least squares).  The equations of a product are sums over its
reviewers, which Spark aggregates in parts, so a product with a third of all
reviews is no burden to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.sources.storage import store_rows

#: Length of a vector, extra weight of a review over a missing one, and penalty on
#: long vectors, in terms of the mean square of the vectors on the other side.
RANK, WEIGHT, PENALTY = 8, 1.0, 3.0
#: Products that every task holds at once, and reviewers compared with them at once.
BLOCK, TILE = 65_536, 256

VECTOR = [f"v{i}" for i in range(RANK)]
CORNERS = [(i, j) for i in range(RANK) for j in range(i, RANK)]


def _half_step(pairs: DataFrame, known: DataFrame, source: str, target: str) -> DataFrame:
    """The best vectors of ``target`` given those of ``source``."""
    everyone = known.agg(*(F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])) for i, j in CORNERS)).first()
    base = np.zeros((RANK, RANK))
    for (i, j), total in zip(CORNERS, everyone):
        base[i, j] = base[j, i] = total or 0
    base += PENALTY * (np.trace(base) / RANK + 1e-9) * np.eye(RANK)

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            left = np.tile(base, (len(rows), 1, 1))
            for i, j in CORNERS:
                left[:, i, j] += WEIGHT * rows[f"s{i}_{j}"].to_numpy()
                left[:, j, i] = left[:, i, j]
            right = (1 + WEIGHT) * rows[VECTOR].to_numpy()
            found = np.linalg.solve(left, right[:, :, None])[:, :, 0]
            yield pd.concat([rows[[target]], pd.DataFrame(found, columns=VECTOR, index=rows.index)], axis=1)

    sums = pairs.join(known, source).groupBy(target).agg(
        *(F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])).alias(f"s{i}_{j}") for i, j in CORNERS),
        *(F.sum(v).alias(v) for v in VECTOR),
    )
    kind = pairs.schema[target].dataType.simpleString()
    schema = f"{target} {kind}, " + ", ".join(f"{v} double" for v in VECTOR)
    return store_rows(sums.mapInPandas(solved, schema), "factors")


def factorize(pairs: DataFrame, rounds: int = 4) -> tuple[DataFrame, DataFrame]:
    """Vectors of all customers and products in the distinct ``customer_id, product_id``.

    Products start with pseudo-random vectors that depend on their id alone.
    """
    start = [((F.xxhash64(F.lit(i), "product_id") % 1000) / 5000 + 0.3).alias(v) for i, v in enumerate(VECTOR)]
    products = store_rows(pairs.select("product_id").distinct().select("product_id", *start), "factors")
    for _ in range(rounds):
        customers = _half_step(pairs, products, "product_id", "customer_id")
        products = _half_step(pairs, customers, "customer_id", "product_id")
    return _half_step(pairs, products, "product_id", "customer_id"), products


def _numbered_by_length(products: DataFrame) -> DataFrame:
    """``products`` with ``place``, their number from the longest vector to the shortest.

    Only the sizes of the sorted parts come to the driver.
    """
    length = F.sqrt(sum(F.col(v) * F.col(v) for v in VECTOR))
    ordered = products.withColumn("length", length).orderBy(F.desc("length"), "product_id")
    parts = store_rows(ordered.withColumns({"at": F.monotonically_increasing_id()}), "ordered-products")
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = sorted(parts.groupBy(part.alias("part")).count().collect())
    starts, total = [], 0
    for row in sizes:
        starts.append((row["part"], total))
        total += row["count"]
    offsets = products.sparkSession.createDataFrame(starts, "part long, start long")
    return parts.join(F.broadcast(offsets), part == F.col("part")).withColumn("place", F.col("start") + within).drop(
        "at", "part", "start"
    )


def recommend_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per customer, the ``k`` products without a review of theirs that suit them best.

    Products are compared in blocks, from the longest vectors to the shortest.  A
    customer is done when even a vector of the next block's length in their own
    direction couldn't enter their list, so most need only the first block.  Fewer
    than ``k`` rows are returned only to customers with fewer products left.
    """
    spark = reviews.sparkSession
    pairs = store_rows(reviews.select("customer_id", "product_id").distinct(), "review-pairs")
    customers, products = factorize(pairs)
    products = store_rows(_numbered_by_length(products), "numbered-products")
    count = products.count()
    block_of = F.floor(F.col("place") / BLOCK)
    own = store_rows(
        pairs.join(products.select("product_id", "place"), "product_id").select("customer_id", "place"), "own-products"
    )
    schema = f"{customers.schema.simpleString()[7:-1].replace(':', ' ')}, best array<struct<score:double,place:long>>, done boolean"
    left = customers.withColumn("best", F.array().cast("array<struct<score:double,place:long>>"))
    finished = []
    for block in range(-(-count // BLOCK)):
        rows = products.where(block_of == block).orderBy("place").select(*VECTOR, "length").toPandas()
        after = products.where(F.col("place") == (block + 1) * BLOCK).select("length").first()
        shipped = spark.sparkContext.broadcast((rows[VECTOR].to_numpy(), after[0] if after else None, block * BLOCK))

        def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            vectors, next_length, first = shipped.value
            for batch in batches:
                for start in range(0, len(batch), TILE):
                    yield _extended(batch.iloc[start : start + TILE], vectors, next_length, first, k)

        reviewed = own.where(block_of == block).groupBy("customer_id").agg(F.collect_list("place").alias("own"))
        found = store_rows(left.join(reviewed, "customer_id", "left").mapInPandas(compared, schema), "best-products")
        finished.append(found.where("done"))
        left = found.where("not done").drop("done")
        if left.isEmpty():
            break
    if not finished:
        finished = [left]
    best = finished[0].select("customer_id", "best")
    for more in finished[1:]:
        best = best.union(more.select("customer_id", "best"))
    ranked = best.select("customer_id", F.posexplode("best").alias("at", "b")).select(
        "customer_id", (F.col("at") + 1).alias("rank"), "b.score", "b.place"
    )
    return ranked.join(products.select("place", "product_id"), "place").select(
        "customer_id", "rank", "product_id", "score"
    )


def _extended(
    rows: pd.DataFrame, vectors: np.ndarray, next_length: float | None, first: int, k: int
) -> pd.DataFrame:
    """The customers in ``rows`` with their best products after one more block."""
    wishes = rows[VECTOR].to_numpy()
    scores = wishes @ vectors.T
    for i, own in enumerate(rows["own"]):
        if own is not None:
            scores[i, np.asarray(own, dtype=np.int64) - first] = -np.inf
    lists, done = [], []
    lengths = np.sqrt((wishes**2).sum(axis=1))
    for line, before, length in zip(scores, rows["best"], lengths):
        top = np.argpartition(-line, k - 1)[:k] if k < len(line) else np.arange(len(line))
        new = [(float(line[i]), int(i) + first) for i in top if line[i] > -np.inf]
        old = [(b["score"], b["place"]) for b in before]
        best = sorted(old + new, key=lambda entry: (-entry[0], entry[1]))[:k]
        lists.append([{"score": score, "place": place} for score, place in best])
        done.append(next_length is None or (len(best) == k and best[-1][0] >= length * next_length))
    return rows.drop(columns=["own", "best"]).assign(best=lists, done=done)
