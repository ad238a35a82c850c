"""Word counting over review bodies, per star rating and globally.

Rating word counts use the punctuation tokenizer and drop stop words; global
token counts split at single spaces and keep case.  Every count is a
``groupBy(...).count()``: Spark aggregates each map task's words locally
before the shuffle, so a word (or rating) that is very frequent costs one row
per task on the wire, never one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import (
    rating_words,
    split_on_space_keep_case,
    tokenize_on_punctuation,
)
from plaudit.operators.ranking import top_k, top_one

RATINGS = (1, 2, 3, 4, 5)


def valid_rating(df: DataFrame) -> DataFrame:
    """Keep rows whose star_rating is 1 to 5."""
    return df.where(F.col("star_rating").between(1, 5))


def remove_stop_words(
    df: DataFrame, stop_words: DataFrame | Iterable[str], column: str = "word"
) -> DataFrame:
    """Drop rows whose ``column`` is exactly a stop word.

    ``stop_words`` is a table with a ``word`` column or a collection of words.
    A table becomes an anti-join that Spark broadcasts when the table is
    small (a stop list is), which runs in the same generated code as the
    word explode.
    """
    if isinstance(stop_words, DataFrame):
        stops = stop_words.select(F.col("word").alias(column)).distinct()
        return df.join(stops, column, "left_anti")
    return df.where(~F.col(column).isin(list(stop_words)))


def rating_body_words(reviews: DataFrame, stop_words) -> DataFrame:
    """One ``(star_rating, word)`` row per non-stop body word of every valid review."""
    rows = valid_rating(reviews).where(F.col("review_body").isNotNull())
    words = rows.select("star_rating", F.explode(rating_words("review_body")).alias("word"))
    return remove_stop_words(words, stop_words)


def word_count_by_rating(reviews: DataFrame, stop_words) -> DataFrame:
    """Occurrences of every non-stop body word per star rating 1-5.

    All rows count (verified or not, repeats too); only bodies are read.
    """
    return (
        rating_body_words(reviews, stop_words)
        .groupBy("star_rating", "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def argmax_word(counts: DataFrame, group_cols=("star_rating",)) -> DataFrame:
    """Per group, the word with the largest count; ties go to the smallest word.

    Strings compare by UTF-8 bytes, so the smallest word is the byte-order
    minimum.  Repeated keys are compared as separate candidates, not summed.
    """
    return top_one(counts, list(group_cols), [F.desc("word_count"), F.asc("word")])


def top_word_by_rating(reviews: DataFrame, stop_words) -> DataFrame:
    """The most frequent non-stop body word of each star rating."""
    return argmax_word(word_count_by_rating(reviews, stop_words)).select(
        "star_rating", "word", "word_count"
    )


def top_word_by_category_rating(reviews: DataFrame, stop_words) -> DataFrame:
    """The most frequent non-stop body word of each category and star rating."""
    rows = valid_rating(reviews).where(
        F.col("product_category").isNotNull() & F.col("review_body").isNotNull()
    )
    words = rows.select(
        "product_category", "star_rating", F.explode(rating_words("review_body")).alias("word")
    )
    counts = (
        remove_stop_words(words, stop_words)
        .groupBy("product_category", "star_rating", "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )
    return argmax_word(counts, ("product_category", "star_rating")).select(
        "product_category", "star_rating", "word", "word_count"
    )


def review_frequency_by_rating_word(reviews: DataFrame, stop_words) -> DataFrame:
    """Per rating and word, how many reviews use the word at least once."""
    rows = valid_rating(reviews).where(F.col("review_body").isNotNull())
    words = rows.select(
        "star_rating", F.explode(F.array_distinct(rating_words("review_body"))).alias("word")
    )
    return (
        remove_stop_words(words, stop_words)
        .groupBy("star_rating", "word")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def word_rating_association(reviews: DataFrame, stop_words, min_reviews: int = 100) -> DataFrame:
    """Mean rating of the reviews that use each word, for words in enough reviews."""
    rows = valid_rating(reviews).where(F.col("review_body").isNotNull())
    words = rows.select(
        "star_rating", F.explode(F.array_distinct(rating_words("review_body"))).alias("word")
    )
    return (
        remove_stop_words(words, stop_words)
        .groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg("star_rating").alias("avg_rating"),
        )
        .where(F.col("review_count") >= min_reviews)
    )


def top_bigram_by_rating(reviews: DataFrame, stop_words) -> DataFrame:
    """Per rating, the most frequent pair of adjacent non-stop body words."""
    rows = valid_rating(reviews).where(F.col("review_body").isNotNull())
    words = tokenize_on_punctuation("review_body")
    pairs = F.arrays_zip(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))).alias("first_word"),
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))).alias("second_word"),
    )
    bigrams = rows.select("star_rating", F.explode(pairs).alias("p")).select(
        "star_rating", "p.first_word", "p.second_word"
    )
    bigrams = remove_stop_words(bigrams, stop_words, "first_word")
    bigrams = remove_stop_words(bigrams, stop_words, "second_word")
    counts = bigrams.groupBy("star_rating", "first_word", "second_word").agg(
        F.count(F.lit(1)).alias("bigram_count")
    )
    return top_one(
        counts,
        ["star_rating"],
        [F.desc("bigram_count"), F.asc("first_word"), F.asc("second_word")],
    )


def review_length_stats_by_rating(reviews: DataFrame) -> DataFrame:
    """Per rating: review count and min, max and mean body length in words."""
    rows = valid_rating(reviews).where(F.col("review_body").isNotNull())
    lengths = rows.select(
        "star_rating", F.size(tokenize_on_punctuation("review_body")).cast("bigint").alias("n")
    )
    return lengths.groupBy("star_rating").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.min("n").alias("min_words"),
        F.max("n").alias("max_words"),
        F.avg("n").alias("avg_words"),
    )


def review_tokens(reviews: DataFrame) -> DataFrame:
    """Positioned lower-case body words (punctuation tokenizer, no stop-word removal)."""
    rows = reviews.where(F.col("review_body").isNotNull())
    return rows.select(
        "review_id",
        "star_rating",
        F.posexplode(tokenize_on_punctuation("review_body")).alias("position", "word"),
    ).select(
        "review_id",
        "star_rating",
        (F.col("position") + 1).cast("int").alias("position"),
        "word",
    )


def word_count_global(verified: DataFrame) -> DataFrame:
    """Occurrences of every space-separated body token, case kept, empty tokens included."""
    tokens = verified.where(F.col("review_body").isNotNull()).select(
        F.explode(split_on_space_keep_case("review_body")).alias("word")
    )
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def top_words_global(verified: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent space-separated body tokens, ranked 1..k.

    Ordered by count descending, then word ascending.  ``orderBy().limit()``
    becomes a ``TakeOrderedAndProject``: each task keeps its own top ``k``.
    """
    counts = word_count_global(verified)
    top = counts.orderBy(F.desc("word_count"), F.asc("word")).limit(k)
    return top_k(top.withColumn("_all", F.lit(0)), ["_all"], [F.desc("word_count"), F.asc("word")], k).select(
        F.col("rank").cast("int").alias("rank"), "word", "word_count"
    )
