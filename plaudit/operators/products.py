"""Per-product review statistics and the product review report.

A product is its raw, case-sensitive title.  Only verified reviews (flag
exactly ``Y``) with a title count.  The report takes each product's statistics
and its most frequent words from one scan and one aggregation (see
:func:`product_review_report`); the smaller functions compute each piece alone.

Title exclusion is tested inside each row, against the row's own title, so
no list of title words is built, shuffled or broadcast.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.text import empty_words, long_words, tokenize_on_space
from plaudit.operators.ranking import top_k, top_one, top_with_ties
from plaudit.sources.storage import store_rows

REPORT_COLUMNS = ("product_title", "avg_rating", "review_count", "word", "word_count")

#: Reviews of which one task counts the words, which take several times the memory of the texts.
REVIEWS_PER_TASK = 10_000


def report_order() -> list[F.Column]:
    """File order of the report: best rated first, then most reviewed."""
    return [F.desc("avg_rating"), F.desc("review_count"), F.asc("product_title"), F.asc("word")]


def filter_verified(reviews: DataFrame) -> DataFrame:
    """Keep rows whose verified flag is exactly ``Y``."""
    return reviews.where(F.col("verified_purchase") == "Y")


def verified_reviews(reviews: DataFrame) -> DataFrame:
    """Verified rows that name a product."""
    return filter_verified(reviews).where(F.col("product_title").isNotNull())


def project_review_columns(reviews: DataFrame) -> DataFrame:
    """The four columns the product report reads."""
    return reviews.select("product_title", "star_rating", "review_headline", "review_body")


def round_avg_rating(c) -> F.Column:
    """Round half-up to one decimal (4.25 -> 4.3)."""
    return F.round(c, 1)


def product_rating_stats(verified: DataFrame) -> DataFrame:
    """Per product: verified review count and rounded average rating.

    The average covers non-NULL ratings; a product whose ratings are all NULL
    gets a NULL average but still counts its reviews.
    """
    return verified.groupBy("product_title").agg(
        round_avg_rating(F.avg("star_rating")).alias("avg_rating"),
        F.count(F.lit(1)).alias("review_count"),
    )


def product_review_counts(verified: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Per product, its verified review count, for products with at least ``min_reviews``."""
    return (
        verified.groupBy("product_title")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .where(F.col("review_count") >= min_reviews)
    )


def keyword_rows(verified: DataFrame, min_length: int = 5, keys=("product_title",)) -> DataFrame:
    """One ``(keys..., word)`` row per keyword occurrence of every review.

    The title is split once per review, next to the long words; each exploded
    word is then checked against that array.  (Inside an array lambda the
    title would be split again for every word.)
    """
    rows = verified.select(
        *keys,
        tokenize_on_space("product_title").alias("_title_pieces"),
        long_words("review_headline", "review_body", min_length).alias("_words"),
    )
    return (
        rows.select(*keys, "_title_pieces", F.explode("_words").alias("word"))
        .where(~F.array_contains("_title_pieces", F.col("word")))
        .drop("_title_pieces")
    )


def review_keywords_table(verified: DataFrame, min_length: int = 5) -> DataFrame:
    """Per review: its keywords, headline words first, in order, repeats kept."""
    rows = verified.select(
        "review_id",
        "product_title",
        tokenize_on_space("product_title").alias("_title_pieces"),
        long_words("review_headline", "review_body", min_length).alias("_words"),
    )
    words = F.filter("_words", lambda word: ~F.array_contains("_title_pieces", word))
    return rows.select("review_id", "product_title", words.alias("words"))


def word_count_by_product(verified: DataFrame, min_length: int = 5, keys=("product_title",)) -> DataFrame:
    """Occurrences of every keyword per product."""
    return (
        keyword_rows(verified, min_length, keys)
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def top_words_by_product(counts: DataFrame, keys=("product_title",)) -> DataFrame:
    """Every word tied at its product's maximum count."""
    return top_with_ties(counts, list(keys), [F.desc("word_count")])


def modal_word_by_product(verified: DataFrame, min_length: int = 5) -> DataFrame:
    """One most frequent keyword per product, ties to the smallest word; no threshold."""
    counts = word_count_by_product(verified, min_length)
    return top_one(counts, ["product_title"], [F.desc("word_count"), F.asc("word")]).select(
        "product_title", "word", "word_count"
    )


def report_entry_counts(verified: DataFrame, min_length: int = 5, keys=("product_title",)) -> DataFrame:
    """Per (product, word): ``n``, ``rating_sum``, ``rated`` and ``is_stats``.

    Each verified review contributes one statistics entry (word NULL, with
    ``n`` counting reviews and the rating sums) and one entry per keyword
    occurrence, so one aggregation yields both halves of the report.
    """
    keys = list(keys)
    # A NULL entry in front of the keywords stands for the review itself.
    entries = F.concat(F.array(F.lit(None).cast("string")), long_words("review_headline", "review_body", min_length))
    rows = verified.select(
        *keys,
        "star_rating",
        tokenize_on_space("product_title").alias("_title_pieces"),
        entries.alias("_entries"),
    )
    exploded = rows.select(*keys, "star_rating", "_title_pieces", F.explode("_entries").alias("word"))
    stats_entry = F.col("word").isNull()
    return exploded.where(
        stats_entry | ~F.array_contains("_title_pieces", F.col("word"))
    ).groupBy(*keys, "word").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(stats_entry, F.col("star_rating"))).alias("rating_sum"),
        F.count(F.when(stats_entry, F.col("star_rating"))).alias("rated"),
        F.max(stats_entry).alias("is_stats"),
    )


def deal_out_by_product(verified: DataFrame, keys=("product_title",)) -> list[DataFrame]:
    """``verified`` in one or two frames, of which the first keeps each product in one task.

    Its tasks get about ``REVIEWS_PER_TASK`` reviews each, however many there are.
    Products with more reviews than that stay spread over the tasks that read
    them, in the second frame.  The reviews are read once more to count them.
    """
    counts = verified.groupBy(*keys).agg(F.count(F.lit(1)).alias("_reviews"))
    sizes = store_rows(counts, "product-sizes")
    total, most = sizes.select(F.sum("_reviews"), F.max("_reviews")).first()
    tasks = max((total or 0) // REVIEWS_PER_TASK + 1, verified.sparkSession.sparkContext.defaultParallelism)
    if (most or 0) <= REVIEWS_PER_TASK:
        return [verified.repartition(tasks, *keys)]
    # At most one product in so many reviews, so the list stays short.
    large = F.broadcast(sizes.where(F.col("_reviews") > REVIEWS_PER_TASK))
    same = reduce(and_, (verified[key].eqNullSafe(large[key]) for key in keys))
    others = verified.join(large, same, "left_anti").repartition(tasks, *keys)
    return [others, verified.join(large, same, "left_semi")]


def product_review_report(
    reviews: DataFrame, min_reviews: int = 10, min_length: int = 5, keys=("product_title",), by_product: bool = False
) -> DataFrame:
    """Rounded average rating, review count and top title-free words per product.

    Products need at least ``min_reviews`` verified reviews; every word tied
    at the product's top count gets a row, and products without any counted
    word are absent.  ``keys`` may add leading grouping columns (for example
    ``("marketplace", "product_title")`` for one report per marketplace).

    The input is read and tokenized once: each review explodes into one
    statistics entry (a NULL word carrying its rating) plus one entry per keyword, and a
    single aggregation keyed by (product, word) yields both the per-product
    statistics and the word counts, which meet again in one window pass.

    With ``by_product``, reviews are first dealt out by product, so that their
    texts are shuffled instead of their many words and a task holds the words of
    few products.  That pays off for tables that are cheap to read again.
    """
    keys = list(keys)
    verified = verified_reviews(reviews)
    frames = deal_out_by_product(verified, keys) if by_product else [verified]
    reports = [_top_words(report_entry_counts(frame, min_length, keys), min_reviews, keys) for frame in frames]
    return reduce(DataFrame.unionByName, reports)


def _top_words(counted: DataFrame, min_reviews: int, keys: list[str]) -> DataFrame:
    """The report of the products in ``counted``, which :func:`report_entry_counts` returned."""
    # Per product, the statistics entry ranks first and every word tied at
    # the top count ranks second; a rank filter keeps just those rows (each
    # task keeps its own leaders before the shuffle), and a second window
    # over those few rows per product copies the statistics onto the words.
    by_product = Window.partitionBy(*keys)
    ranked = counted.withColumn(
        "_rank", F.rank().over(by_product.orderBy(F.desc("is_stats"), F.desc("n")))
    ).where(F.col("_rank") <= 2)

    def from_stats(c: str) -> Column:
        return F.max(F.when(F.col("is_stats"), F.col(c))).over(by_product)

    joined = ranked.select(
        *keys,
        "word",
        "is_stats",
        F.col("n").alias("word_count"),
        from_stats("n").alias("review_count"),
        round_avg_rating(from_stats("rating_sum") / from_stats("rated")).alias("avg_rating"),
    )
    return joined.where(~F.col("is_stats") & (F.col("review_count") >= min_reviews)).select(
        *keys, *REPORT_COLUMNS[1:]
    )


def collect_product_words(verified: DataFrame, min_length: int = 5) -> DataFrame:
    """Per product, every keyword of all its reviews in one sorted list, repeats kept.

    The list is built from per-(product, word) counts, so the shuffle moves
    one row per distinct word rather than every occurrence; a product with
    verified reviews but no keyword gets an empty list.
    """
    counts = word_count_by_product(verified, min_length)
    repeated = counts.select(
        "product_title", F.array_repeat("word", F.col("word_count").cast("int")).alias("w")
    )
    lists = repeated.groupBy("product_title").agg(
        F.sort_array(F.flatten(F.collect_list("w"))).alias("words")
    )
    products = verified.select("product_title").distinct()
    return products.join(lists, "product_title", "left").select(
        "product_title", F.coalesce("words", empty_words()).alias("words")
    )


def product_word_histogram(verified: DataFrame, min_length: int = 5) -> DataFrame:
    """Per product with keywords, a map from each keyword to its occurrences."""
    counts = word_count_by_product(verified, min_length)
    return counts.groupBy("product_title").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "word_count"))).alias("histogram")
    )


def distinct_product_words(verified: DataFrame, min_length: int = 5) -> DataFrame:
    """Each product's vocabulary: distinct (product, keyword) pairs."""
    return keyword_rows(verified, min_length).distinct()


def tfidf_top_words_by_product(verified: DataFrame, k: int = 3, min_length: int = 5) -> DataFrame:
    """Per product, the ``k`` keywords with the highest tf * ln(n / df)."""
    counts = store_rows(word_count_by_product(verified, min_length), "product-word-counts")
    n_products = counts.select(F.countDistinct("product_title")).scalar()
    df = store_rows(counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")), "word-products")
    scored = counts.join(df, "word").select(
        "product_title",
        "word",
        (F.col("word_count") * F.log(n_products / F.col("df"))).alias("score"),
    )
    return top_k(scored, ["product_title"], [F.desc("score"), F.asc("word")], k).select(
        "product_title", F.col("rank").cast("int").alias("rank"), "word", "score"
    )
