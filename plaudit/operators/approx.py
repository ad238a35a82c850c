"""Approximate aggregates and sampling for very large review tables.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``),
which stay in a compact sparse form for the many small groups of a
long-tailed table and grow to a fixed dense size only for large groups.
Quantiles use ``percentile_approx`` (a mergeable quantile summary with a
stated rank error).  Sampling is Bernoulli per row within each stratum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators.words import rating_body_words

# HyperLogLog precision (log2 of the register count): 12 gives about 1.6%
# relative standard error, 14 about 0.8%.
CUSTOMER_SKETCH_LG_K = 12
VOCABULARY_SKETCH_LG_K = 14


def approx_distinct_customers_by_product(reviews: DataFrame, lg_k: int = CUSTOMER_SKETCH_LG_K) -> DataFrame:
    """Estimated number of distinct reviewers per product id."""
    sketch = F.hll_sketch_agg("customer_id", lg_k)
    return reviews.groupBy("product_id").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("est_customers")
    )


def approx_vocabulary_size_by_rating(
    reviews: DataFrame, stop_words, lg_k: int = VOCABULARY_SKETCH_LG_K
) -> DataFrame:
    """Estimated number of distinct non-stop body words per rating."""
    words = rating_body_words(reviews, stop_words)
    return words.groupBy("star_rating").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("bigint").alias("est_distinct_words")
    )


def approx_top_words_by_rating(
    reviews: DataFrame, stop_words, k: int = 10, counters: int = 10_000
) -> DataFrame:
    """The ``k`` most frequent non-stop body words per rating, with estimated counts.

    A frequent-items sketch of at most ``counters`` words per rating and task is
    all that is kept and shuffled.  An estimate is off by less than four parts in
    ``counters`` of a rating's words.
    """
    top = F.expr(f"approx_top_k(word, {k}, {counters})").alias("top")
    return (
        rating_body_words(reviews, stop_words)
        .groupBy("star_rating")
        .agg(top)
        .select("star_rating", F.inline("top").alias("word", "est_count"))
    )


def approx_vote_quantiles_by_category(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total votes per category."""
    rows = reviews.where(F.col("product_category").isNotNull() & F.col("total_votes").isNotNull())
    q = F.percentile_approx("total_votes", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("product_category").agg(q.alias("q")).select(
        "product_category",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def rating_stratum() -> F.Column:
    """Stratum label: the rating 1 to 5, or 0 for NULL and other ratings."""
    r = F.col("star_rating")
    return F.when(r.between(1, 5), r).otherwise(F.lit(0))


def stratified_sample(
    df: DataFrame, stratum, fractions: dict, seed: int = 17
) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``stratum`` is a column expression; strata missing from ``fractions``
    are not sampled.  Runs per partition with no shuffle.
    """
    labelled = df.withColumn("_stratum", stratum)
    return labelled.sampleBy("_stratum", fractions, seed).drop("_stratum")


def stratified_review_sample(reviews: DataFrame, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """Five percent of the reviews of every rating stratum (and of the other ratings)."""
    fractions = {s: fraction for s in range(0, 6)}
    sample = stratified_sample(reviews, rating_stratum(), fractions, seed)
    return sample.select("review_id", "star_rating", "product_id", "review_body")
