"""Sets of products that many of the same people reviewed, each as large as possible.

Products are ordered from frequent to rare.  Every set is found at its rarest
product, where only the reviewers of that product and the more frequent products
they share matter.  The most popular product therefore never gathers its
reviewers in one place, and equal selections of reviewers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.sources.storage import store_rows


def closed_sets(has: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """All closed sets of columns that rows of total weight ``least`` or more have.

    ``has[row, column]`` tells what a row has.  A set is closed if no other
    column is in all the rows that have the set.  Each set grows from one other
    set only, by a column after which nothing in front is added.
    """
    everyone = np.arange(len(weights))
    if weights.sum() < least:
        return
    start = has.all(axis=0)
    yield np.flatnonzero(start), int(weights.sum())
    open_sets = [(everyone, start, -1)]
    while open_sets:
        rows, chosen, last = open_sets.pop()
        support = weights[rows] @ has[rows]
        for column in np.flatnonzero((support >= least) & ~chosen):
            if column > last:
                fewer = rows[has[rows, column]]
                grown = has[fewer].all(axis=0)
                if (grown[:column] == chosen[:column]).all():
                    yield np.flatnonzero(grown), int(support[column])
                    open_sets.append((fewer, grown, column))


def _shared_pairs(own: DataFrame, min_reviewers: int) -> DataFrame:
    """Pairs ``rare, often`` of product places that enough reviewers have.

    Of ``min_reviewers`` reviewers at least one isn't among the ``min_reviewers`` - 1
    with the most products.  So those few don't bring up pairs, which would grow with
    the square of their products; they are only asked about the pairs of others.
    """
    sizes = own.groupBy("customer_id").agg(F.count("*").alias("n"))
    largest = store_rows(sizes.orderBy(F.desc("n"), "customer_id").limit(min_reviewers - 1), "largest-reviewers")
    others = own.join(F.broadcast(largest), "customer_id", "left_anti")
    them = store_rows(own.join(F.broadcast(largest.select("customer_id")), "customer_id"), "largest-reviews")

    def sides(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
        return tuple(reviews.select("customer_id", F.col("place").alias(side)) for side in ("rare", "often"))

    rare, often = sides(others)
    counted = store_rows(
        rare.join(often, "customer_id").where("often < rare").groupBy("rare", "often").agg(F.count("*").alias("n")),
        "product-pairs",
    )
    rare, often = sides(them)
    more = counted.join(rare, "rare").join(often, ["customer_id", "often"]).select("rare", "often", F.lit(1).alias("n"))
    total = counted.union(more).groupBy("rare", "often").agg(F.sum("n").alias("n"))
    return store_rows(total.where(F.col("n") >= min_reviewers).select("rare", "often"), "shared-pairs")


def product_bundles(reviews: DataFrame, min_reviewers: int = 10) -> DataFrame:
    """Sets of two or more products that at least ``min_reviewers`` reviewers have.

    A set is left out if a larger one has the same reviewers.  ``lift`` compares
    the share of reviewers who have the set with the one expected if products were
    chosen independently.
    """
    pairs = store_rows(reviews.select("customer_id", "product_id").distinct(), "review-pairs")
    everyone = pairs.select("customer_id").distinct().count()
    counts = pairs.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_reviewers)
    # A place orders products by falling frequency; ids settle ties.
    place = F.struct((-F.col("n")).alias("falling"), "product_id")
    products = store_rows(counts.withColumn("place", place), "frequent-products")
    own = store_rows(pairs.join(products.select("product_id", "place"), "product_id").drop("product_id"), "frequent-reviews")
    shared = _shared_pairs(own, min_reviewers)
    held = (
        shared.join(own.withColumnRenamed("place", "rare"), "rare")
        .join(own.withColumnRenamed("place", "often"), ["customer_id", "often"])
        .groupBy("rare", "customer_id")
        .agg(F.array_sort(F.collect_list("often")).alias("others"))
        .groupBy("rare", "others")
        .agg(F.count("*").alias("n"))
        .select(F.col("rare.product_id").alias("rare"), F.col("others.product_id").alias("others"), "n")
    )

    def grown(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        names = sorted({name for others in rows["others"] for name in others})
        column = {name: i for i, name in enumerate(names)}
        has = np.zeros((len(rows), len(names)), dtype=bool)
        for i, others in enumerate(rows["others"]):
            has[i, [column[name] for name in others]] = True
        found = closed_sets(has, rows["n"].to_numpy(), min_reviewers)
        sets = [([*(names[i] for i in chosen), key[0]], n) for chosen, n in found if len(chosen)]
        return pd.DataFrame(sets, columns=["products", "reviewer_count"])

    found = store_rows(
        held.groupBy("rare")
        .applyInPandas(grown, "products array<string>, reviewer_count long")
        .withColumn("set", F.monotonically_increasing_id()),
        "product-sets",
    )
    described = store_rows(
        found.select("set", "reviewer_count", F.explode("products").alias("product_id"))
        .join(products, "product_id")
        .groupBy("set", "reviewer_count")
        .agg(F.array_sort(F.collect_list("place")).alias("places"), F.product(F.col("n") / everyone).alias("chance")),
        "described-sets",
    )
    # Where a rarer product is in all the same reviews, a set is the front part of a larger one.
    parts = F.transform(F.sequence(F.lit(2), F.size("places") - 1), lambda n: F.slice("places", 1, n))
    larger = described.where(F.size("places") > 2).select("reviewer_count", F.explode(parts).alias("places"))
    return described.join(larger, ["places", "reviewer_count"], "left_anti").select(
        F.array_sort("places.product_id").alias("products"),
        "reviewer_count",
        (F.col("reviewer_count") / everyone / F.col("chance")).alias("lift"),
    )
