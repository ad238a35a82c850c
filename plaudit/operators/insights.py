"""What buyers say about a product, which reviews say it best, and when its ratings changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.text import rating_words
from plaudit.operators.ranking import top_k, top_one, top_with_ties
from plaudit.operators.words import remove_stop_words, valid_rating
from plaudit.sources.storage import store_rows


def praise_and_complaint_words(
    reviews: DataFrame, stop_words: DataFrame, min_each: int = 10, k: int = 5
) -> DataFrame:
    """Per product, the ``k`` words most typical of its good reviews and of its bad ones.

    A review is good from 4 stars on and bad up to 2.  Shares of reviews that use a
    word are compared as exact fractions, over their common denominator.
    """
    good = F.col("star_rating") >= 4
    rated = valid_rating(reviews).where("star_rating <> 3")
    sides = [F.count_if(good).alias("good"), F.count_if(~good).alias("bad")]
    products = rated.groupBy("product_id").agg(*sides).where(
        (F.col("good") >= min_each) & (F.col("bad") >= min_each)
    )
    used = rated.select(
        "product_id", "star_rating", F.explode(F.array_distinct(rating_words("review_body"))).alias("word")
    )
    counts = remove_stop_words(used, stop_words).groupBy("product_id", "word").agg(
        F.count_if(good).alias("good_uses"), F.count_if(~good).alias("bad_uses")
    )
    compared = store_rows(counts, "good-and-bad-words").join(store_rows(products, "rated-products"), "product_id")
    gap = F.col("good_uses") * F.col("bad") - F.col("bad_uses") * F.col("good")
    kinds = compared.withColumn("gap", gap).where("gap <> 0").withColumn(
        "kind", F.when(F.col("gap") > 0, "praise").otherwise("complaint")
    )
    return top_k(kinds, ["product_id", "kind"], [F.desc(F.abs("gap")), F.asc("word")], k).select(
        "product_id",
        "kind",
        F.col("rank").cast("int").alias("rank"),
        "word",
        (F.col("good_uses") / F.col("good")).alias("good_share"),
        (F.col("bad_uses") / F.col("bad")).alias("bad_share"),
    )


def rating_turning_points(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Per product, the date that best splits its ratings into a before and a since.

    The strength of a date is the difference of the two means times
    sqrt(n1 * n2 / (n1 + n2)); of equal strengths the earliest date wins.  Ratings
    are summed per day first, so windows run over a product's days.
    """
    days = valid_rating(reviews).where(F.col("review_date").isNotNull()).groupBy("product_id", "review_date").agg(
        F.count("*").alias("n"), F.sum("star_rating").alias("stars")
    )
    product = Window.partitionBy("product_id")
    earlier = product.orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select(
        "product_id",
        F.col("review_date").alias("turn_date"),
        F.sum("n").over(earlier).alias("reviews_before"),
        F.sum("stars").over(earlier).alias("stars_before"),
        F.sum("n").over(product).alias("reviews"),
        F.sum("stars").over(product).alias("stars"),
    ).where(F.col("reviews_before").isNotNull() & (F.col("reviews") >= min_reviews))
    since = F.col("reviews") - F.col("reviews_before")
    means = split.withColumns(
        {
            "reviews_since": since,
            "avg_before": F.col("stars_before") / F.col("reviews_before"),
            "avg_since": (F.col("stars") - F.col("stars_before")) / since,
        }
    )
    weight = F.sqrt(F.col("reviews_before") * F.col("reviews_since") / F.col("reviews"))
    strong = means.withColumn("strength", F.abs(F.col("avg_since") - F.col("avg_before")) * weight)
    best = strong.withColumn("greatest", F.max("strength").over(product)).where(
        (F.col("greatest") >= 1e-9) & (F.col("strength") >= F.col("greatest") * (1 - 1e-9))
    )
    return top_k(best, ["product_id"], [F.asc("turn_date")], 1).select(
        "product_id", "turn_date", "reviews_before", "reviews_since", "avg_before", "avg_since", "strength"
    )


def representative_reviews(reviews: DataFrame, stop_words: DataFrame, k: int = 3) -> DataFrame:
    """Per product, up to ``k`` reviews that together use the words most of its reviews use.

    A review gains 10 for every review that shares one of its words not covered yet,
    and loses 1 for every word and review of the product.  The greatest gain is picked
    until none is above 0.  Gains only fall, so reviews without one at first are left out
    at once.
    """
    texts = reviews.where(F.col("review_body").isNotNull()).select("product_id", "review_id", "review_body")
    texts = store_rows(texts.distinct().withColumn("text", F.monotonically_increasing_id()), "texts")
    sizes = store_rows(texts.groupBy("product_id").agg(F.count("*").alias("reviews")), "review-counts")
    words = F.explode(F.array_distinct(rating_words("review_body"))).alias("word")
    used = store_rows(remove_stop_words(texts.select("product_id", "text", words), stop_words), "text-words")
    counts = store_rows(used.groupBy("product_id", "word").agg(F.count("*").alias("n")), "word-counts")
    # With its words in one row, a text without a gain is dropped before anything else is joined.
    weighed = used.join(counts, ["product_id", "word"]).groupBy("product_id", "text").agg(
        F.collect_list(F.struct("word", "n")).alias("words")
    )
    common = F.aggregate("words", F.lit(0).cast("long"), lambda total, used: total + used["n"])
    open_texts = weighed.join(sizes, "product_id").withColumn("cost", F.col("reviews") * F.size("words"))
    open_texts = store_rows(open_texts.where(10 * common > F.col("cost")).drop("reviews"), "open-texts")
    open_words = open_texts.select("product_id", "text", "cost", F.inline("words"))
    ids = texts.select("text", "review_id")
    picks = None
    for rank in range(1, k + 1):
        gains = open_words.groupBy("product_id", "text").agg((10 * F.sum("n") - F.first("cost")).alias("gain"))
        first = top_with_ties(gains.where("gain > 0").join(ids, "text"), ["product_id"], [F.desc("gain"), F.asc("review_id")])
        bodies = first.join(texts.select("text", "review_body"), "text")
        best = top_one(bodies, ["product_id"], [F.asc("review_body")]).withColumn("rank", F.lit(rank))
        best = store_rows(best, "picked-reviews")
        picks = best if picks is None else picks.union(best)
        if rank < k:
            covered = best.select("text").join(open_texts, "text").select("product_id", F.explode("words.word").alias("word"))
            covered = store_rows(covered, "covered-words")
            open_words = store_rows(open_words.join(covered, ["product_id", "word"], "left_anti"), "open-words")
    return picks.select("product_id", "rank", "review_id", "review_body", "gain")
