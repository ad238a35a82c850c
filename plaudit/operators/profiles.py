"""Descriptive review statistics by category, product, reviewer and time.

All rows count, repeats included, unless a function says otherwise.  Every
result is a ``groupBy`` with map-side partial aggregation, so a hot product
or a prolific reviewer is reduced inside each task before the shuffle.
Windows run only over already aggregated rows (one row per product and day),
never over raw reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.operators.ranking import top_k
from plaudit.sources.storage import store_rows


def _verified() -> Column:
    return F.col("verified_purchase") == "Y"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def category_rating_stats(reviews: DataFrame) -> DataFrame:
    """Per category (NULL is a group): volume, verified volume, mean rating, distinct products."""
    return reviews.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("review_count"),
        _count_if(_verified()).alias("verified_count"),
        F.avg("star_rating").alias("avg_rating"),
        F.countDistinct("product_id").alias("distinct_products"),
    )


def rating_distribution_by_product(reviews: DataFrame) -> DataFrame:
    """Per product id: reviews at each star level, other ratings and the total."""
    r = F.col("star_rating")
    stars = [_count_if(r == k).alias(f"stars_{k}") for k in range(1, 6)]
    return reviews.groupBy("product_id").agg(
        *stars,
        _count_if(r.isNull() | ~r.between(1, 5)).alias("other_ratings"),
        F.count(F.lit(1)).alias("total_reviews"),
    )


def helpfulness_by_rating(reviews: DataFrame) -> DataFrame:
    """Per rating 1-5: reviews, helpful and total votes, helpful share."""
    sums = (
        reviews.where(F.col("star_rating").between(1, 5))
        .groupBy("star_rating")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.coalesce(F.sum("helpful_votes"), F.lit(0)).cast("bigint").alias("helpful_votes"),
            F.coalesce(F.sum("total_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        )
    )
    return sums.withColumn(
        "helpful_ratio",
        F.when(F.col("total_votes") != 0, F.col("helpful_votes") / F.col("total_votes")),
    )


def monthly_product_rating_trend(reviews: DataFrame) -> DataFrame:
    """Per product id and calendar month: reviews and mean rating."""
    dated = reviews.where(F.col("review_date").isNotNull())
    return dated.groupBy("product_id", F.trunc("review_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("star_rating").alias("avg_rating")
    )


def rolling_product_rating(reviews: DataFrame, days: int = 90) -> DataFrame:
    """Per product and review day: count and mean rating over the trailing ``days`` days.

    Rows are first reduced to one per product and day; the range window then
    runs over those daily rows, ordered by day number.
    """
    daily = (
        reviews.where(F.col("review_date").isNotNull())
        .groupBy("product_id", "review_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("star_rating").alias("rating_sum"),
            F.count("star_rating").alias("rated"),
        )
        .withColumn("day", F.unix_date("review_date"))
    )
    w = Window.partitionBy("product_id").orderBy("day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "product_id",
        "review_date",
        F.sum("n").over(w).alias("window_reviews"),
        (F.sum("rating_sum").over(w) / F.sum("rated").over(w)).alias("window_avg_rating"),
    )


def customer_review_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products, mean rating, first/last date, verified share."""
    return reviews.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.avg("star_rating").alias("avg_rating"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
        (_count_if(_verified()) / F.count(F.lit(1))).alias("verified_share"),
    )


def marketplace_year_summary(reviews: DataFrame) -> DataFrame:
    """Per marketplace and review year (NULL date is a group): volume, verified, mean rating."""
    return reviews.groupBy("marketplace", F.year("review_date").alias("year")).agg(
        F.count(F.lit(1)).alias("review_count"),
        _count_if(_verified()).alias("verified_count"),
        F.avg("star_rating").alias("avg_rating"),
    )


def category_top_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the ``k`` most reviewed product ids (ties by id) with mean rating."""
    per_product = (
        reviews.where(F.col("product_category").isNotNull())
        .groupBy("product_category", "product_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("star_rating").alias("avg_rating"))
    )
    ranked = top_k(
        per_product, ["product_category"], [F.desc("review_count"), F.asc("product_id")], k
    )
    return ranked.select(
        "product_category",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "review_count",
        "avg_rating",
    )


def customer_rating_deviation(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Per reviewer with enough rated reviews: mean of (rating - product mean rating).

    Ratings are first summed per (reviewer, product), so the join with the
    product means moves one row per pair instead of one per review.
    """
    rated = reviews.where(F.col("star_rating").between(1, 5))
    product_mean = rated.groupBy("product_id").agg(F.avg("star_rating").alias("product_mean"))
    pairs = rated.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("star_rating").alias("rating_sum")
    )
    # Stored, both sides reach the join by plain shuffles, so Spark can split a hot product.
    joined = store_rows(pairs, "rated-pairs").join(store_rows(product_mean, "product-means"), "product_id")
    return (
        joined.groupBy("customer_id")
        .agg(
            F.sum("n").alias("rated_reviews"),
            F.sum(F.col("rating_sum") - F.col("n") * F.col("product_mean")).alias("dev_sum"),
        )
        .where(F.col("rated_reviews") >= min_reviews)
        .select("customer_id", "rated_reviews", (F.col("dev_sum") / F.col("rated_reviews")).alias("mean_deviation"))
    )


def verified_rating_gap_by_product(reviews: DataFrame, min_each: int = 3) -> DataFrame:
    """Per product id: verified vs unverified mean rating and their gap."""
    rated = reviews.where(F.col("star_rating").between(1, 5))
    unverified = F.col("verified_purchase") == "N"
    r = F.col("star_rating")
    stats = rated.groupBy("product_id").agg(
        _count_if(_verified()).alias("verified_reviews"),
        _count_if(unverified).alias("unverified_reviews"),
        F.avg(F.when(_verified(), r)).alias("verified_avg"),
        F.avg(F.when(unverified, r)).alias("unverified_avg"),
    )
    return stats.where(
        (F.col("verified_reviews") >= min_each) & (F.col("unverified_reviews") >= min_each)
    ).withColumn("gap", F.col("verified_avg") - F.col("unverified_avg"))
