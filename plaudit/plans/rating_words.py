"""Rating word jobs: which non-stop body words each star rating uses most.

The two-stage form keeps the classic shape of a counting job followed by an
arg-max job, but as Spark stages: the counts are stored as ``key<TAB>count``
text, which the second stage reads, and the top word of each rating is written
into one folder per rating.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators import words as W
from plaudit.plans.report import tsv_reviews
from plaudit.sources.key_counts import (
    parse_key_count_lines,
    scan_key_counts,
    split_rating_keys,
    write_key_counts,
)
from plaudit.sources.sinks import write_partitioned_by_rating, write_rating_folders_as_text
from plaudit.sources.storage import new_run_dir, store_rows
from plaudit.sources.tables import read_table


def _stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def word_count_by_rating_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count non-stop body words per rating over raw TSV lines; store them as text.

    The output folder must not exist yet: earlier counts are never replaced.
    Returns the stored counts.
    """
    counts = W.word_count_by_rating(tsv_reviews(spark, data_dir), _stop_words(spark, data_dir))
    stored = store_rows(counts, "rating-word-counts")
    write_key_counts(stored, output_dir or new_run_dir(spark, "word_count_by_rating"))
    return stored


def _write_top_words(top: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``word<TAB>count`` lines into one folder per rating; return the stored rows."""
    stored = store_rows(top, "top-words")
    line = F.concat_ws("\t", "word", F.col("word_count").cast("string"))
    write_rating_folders_as_text(stored, path, line, mode)
    return stored


def top_word_by_rating_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Two-stage top word per rating over raw TSV lines.

    Stage 1 stores the rating-word counts as ``key<TAB>count`` lines; stage 2
    picks each rating's top word from the stored lines and writes one
    folder per rating holding ``word<TAB>count``.  A rerun into the same folder
    replaces the earlier output.
    """
    out = output_dir or new_run_dir(spark, "top_word_by_rating")
    counts_dir = os.path.join(out, "counts")
    result_dir = os.path.join(out, "top_word")
    counts = W.word_count_by_rating(tsv_reviews(spark, data_dir), _stop_words(spark, data_dir))
    write_key_counts(counts, counts_dir, mode="overwrite")
    return _write_top_words(_top_saved_words(scan_key_counts(spark, counts_dir)), result_dir, mode="overwrite")


def _top_saved_words(key_counts: DataFrame) -> DataFrame:
    """Each rating's top word; a key saved several times is compared, never summed."""
    return W.argmax_word(split_rating_keys(key_counts))


def argmax_word_by_rating_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, counts_dir: str | None = None
) -> DataFrame:
    """Second stage alone: each rating's top word from saved counts.

    They are read from the files in ``counts_dir`` if it is given, otherwise from the
    table of saved lines.  The result is written as one folder per rating.
    """
    if counts_dir:
        saved = scan_key_counts(spark, counts_dir)
    else:
        saved = parse_key_count_lines(read_table(spark, data_dir, "word_count_lines"), "line")
    return _write_top_words(_top_saved_words(saved), output_dir or new_run_dir(spark, "argmax_word_by_rating"))


def top_word_by_rating_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top non-stop body word per rating over the typed review table."""
    reviews = read_table(spark, data_dir, "product_reviews")
    return W.top_word_by_rating(reviews, _stop_words(spark, data_dir))


def split_by_rating_word_count_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store reviews in one folder per rating, then count each stored set's words.

    Reviews with a rating of 1 to 5 are written whole (repeats kept) under
    ``star_rating=<r>``; the counts are then computed from the stored folders,
    reading only the body and rating columns.
    """
    out = output_dir or new_run_dir(spark, "split_by_rating_word_count")
    reviews = W.valid_rating(tsv_reviews(spark, data_dir)).drop("quarantine_reason")
    write_partitioned_by_rating(reviews, out)
    stored = spark.read.parquet(out)
    return W.word_count_by_rating(stored, _stop_words(spark, data_dir))


def write_reviews_by_rating_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the review table as one folder per rating value; count each folder's rows.

    Rows are stored unchanged; NULL ratings get their own folder.
    """
    out = output_dir or new_run_dir(spark, "write_reviews_by_rating")
    write_partitioned_by_rating(read_table(spark, data_dir, "product_reviews"), out)
    stored = spark.read.parquet(out)
    return stored.groupBy(F.col("star_rating").cast("int").alias("star_rating")).agg(
        F.count(F.lit(1)).alias("review_count")
    )


def top_word_by_category_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top non-stop body word of each category and rating."""
    reviews = read_table(spark, data_dir, "product_reviews")
    return W.top_word_by_category_rating(reviews, _stop_words(spark, data_dir))


def review_frequency_by_rating_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating and word, the number of reviews using the word."""
    reviews = read_table(spark, data_dir, "product_reviews")
    return W.review_frequency_by_rating_word(reviews, _stop_words(spark, data_dir))


def word_rating_association_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of reviews using each word seen in at least 100 reviews."""
    reviews = read_table(spark, data_dir, "product_reviews")
    return W.word_rating_association(reviews, _stop_words(spark, data_dir))


def top_bigram_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent adjacent non-stop word pair per rating."""
    reviews = read_table(spark, data_dir, "product_reviews")
    return W.top_bigram_by_rating(reviews, _stop_words(spark, data_dir))


def review_length_stats_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating, body length in words: min, max, mean."""
    return W.review_length_stats_by_rating(read_table(spark, data_dir, "product_reviews"))


def review_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned lower-case body words of every review."""
    return W.review_tokens(read_table(spark, data_dir, "product_reviews"))


def word_count_global_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every space-separated token of verified bodies, case kept."""
    reviews = read_table(spark, data_dir, "product_reviews")
    return W.word_count_global(reviews.where(F.col("verified_purchase") == "Y"))


def top_words_global_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent space-separated tokens of verified bodies, from raw TSV lines."""
    reviews = tsv_reviews(spark, data_dir)
    return W.top_words_global(reviews.where(F.col("verified_purchase") == "Y"))
