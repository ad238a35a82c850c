"""Product ratings in which unreliable reviewers weigh less.

A reviewer is reliable when their ratings lie near what the products deserve, and
what a product deserves is the mean of its ratings, each weighed by its reviewer's
reliability.  Both are found together, by computing one from the other in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators.words import valid_rating
from plaudit.sources.storage import store_rows


def fair_ratings(reviews: DataFrame, error: float = 5e-7) -> tuple[DataFrame, DataFrame]:
    """Products with ``fair_rating``, and reviewers with ``reliability`` from 0 to 1.

    Ratings run from -1 to 1 in between, as does a product's goodness.  A change of
    the goodness by d changes a reliability by d / 2 at most, and that the next
    goodness by d / 2 at most.  So the distance to the solution is never more than
    the last step, and the loop ends when twice that step is within ``error``.
    Rows without a rating from 1 to 5 don't count; repeated rows count each time.
    """
    rated = valid_rating(reviews).withColumn("w", (F.col("star_rating") - 3) / 2)
    votes = store_rows(rated.groupBy("customer_id", "product_id", "w").agg(F.count("*").alias("n")), "votes")

    def reliability(goodness: DataFrame) -> DataFrame:
        distance = F.sum(F.col("n") * F.abs(F.col("w") - F.col("goodness"))) / F.sum("n")
        reviewers = votes.join(goodness, "product_id").groupBy("customer_id")
        return store_rows(reviewers.agg((1 - distance / 2).alias("reliability")), "reliability")

    goodness = store_rows(
        votes.groupBy("product_id").agg((F.sum(F.col("n") * F.col("w")) / F.sum("n")).alias("goodness")), "goodness"
    )
    while True:
        weighed = F.sum(F.col("n") * F.col("w") * F.col("reliability")) / F.sum("n")
        found = votes.join(reliability(goodness), "customer_id").groupBy("product_id").agg(weighed.alias("next"))
        step = store_rows(found.join(goodness, "product_id"), "goodness")
        moved = step.agg(F.max(F.abs(F.col("next") - F.col("goodness")))).first()[0]
        goodness = step.select("product_id", F.col("next").alias("goodness"))
        if moved is None or 2 * moved <= error:
            break
    plain = votes.groupBy("product_id").agg(
        F.sum("n").alias("review_count"), (3 + 2 * F.sum(F.col("n") * F.col("w")) / F.sum("n")).alias("avg_rating")
    )
    products = plain.join(goodness, "product_id").select(
        "product_id", "review_count", "avg_rating", (3 + 2 * F.col("goodness")).alias("fair_rating")
    )
    return products, reliability(goodness)
