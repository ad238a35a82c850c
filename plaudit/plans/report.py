"""Product review report jobs: rating, review count and top words per product.

Each job reads its input tables from a data folder, runs the report as one
lazy plan, writes the deliverable and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators import products as P
from plaudit.sources.review_tsv import parse_review_lines, scan_reviews_tsv
from plaudit.sources.sinks import write_single_csv
from plaudit.sources.storage import new_run_dir, store_rows
from plaudit.sources.tables import read_table

def tsv_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews parsed from the raw TSV lines table (headers and empty lines skipped)."""
    return parse_review_lines(read_table(spark, data_dir, "review_tsv_lines"))


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Store the report, write it as one sorted headerless CSV file, and return the stored rows."""
    stored = store_rows(report, "report-rows")
    write_single_csv(stored, path, P.report_order(), mode="overwrite")
    return stored


def product_review_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None,
    min_reviews: int = 10, min_length: int = 5,
) -> DataFrame:
    """The flagship report from raw review TSV lines, written as one CSV file."""
    report = P.product_review_report(tsv_reviews(spark, data_dir), min_reviews, min_length)
    return write_report(report, output_dir or new_run_dir(spark, "product_review_report"))


def product_review_report_from_files(
    spark: SparkSession, files: str, output_dir: str | None = None,
    min_reviews: int = 10, min_length: int = 5,
) -> DataFrame:
    """The flagship report from a folder of review TSV files with headers."""
    report = P.product_review_report(scan_reviews_tsv(spark, files), min_reviews, min_length)
    return write_report(report, output_dir or new_run_dir(spark, "product_review_report_from_files"))


def product_review_report_typed_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None,
    min_reviews: int = 10, min_length: int = 5,
) -> DataFrame:
    """The flagship report from the typed review table, written as one CSV file."""
    reviews = read_table(spark, data_dir, "product_reviews")
    report = P.product_review_report(reviews, min_reviews, min_length)
    return write_report(report, output_dir or new_run_dir(spark, "product_review_report_typed"))


def product_review_report_by_marketplace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report computed separately within each marketplace."""
    reviews = read_table(spark, data_dir, "product_reviews")
    return P.product_review_report(reviews, keys=("marketplace", "product_title"), by_product=True)


def product_review_counts_job(spark: SparkSession, data_dir: str, min_reviews: int = 10) -> DataFrame:
    """Verified review count per product, for products at or above the threshold."""
    verified = P.verified_reviews(read_table(spark, data_dir, "product_reviews"))
    return P.product_review_counts(verified, min_reviews)


def product_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified review count and rounded average rating of every product."""
    verified = P.verified_reviews(read_table(spark, data_dir, "product_reviews"))
    return P.product_rating_stats(verified).select("product_title", "avg_rating", "review_count")


def word_count_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every long title-free review word per product."""
    verified = P.verified_reviews(read_table(spark, data_dir, "product_reviews"))
    return P.word_count_by_product(verified)


def review_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per verified review, its ordered long title-free words."""
    verified = P.verified_reviews(read_table(spark, data_dir, "product_reviews"))
    return P.review_keywords_table(verified)


def collect_product_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, all its review keywords in one sorted list."""
    verified = P.verified_reviews(read_table(spark, data_dir, "product_reviews"))
    return P.collect_product_words(verified)


def product_word_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, a keyword-to-occurrences map."""
    verified = P.verified_reviews(read_table(spark, data_dir, "product_reviews"))
    return P.product_word_histogram(verified)


def distinct_product_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's distinct review keywords."""
    verified = P.verified_reviews(read_table(spark, data_dir, "product_reviews"))
    return P.distinct_product_words(verified)


def modal_word_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product (no threshold), its single most frequent keyword, from raw TSV lines."""
    verified = P.verified_reviews(tsv_reviews(spark, data_dir))
    return P.modal_word_by_product(verified)


def tfidf_top_words_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, its three most distinctive keywords by tf-idf."""
    verified = P.verified_reviews(read_table(spark, data_dir, "product_reviews"))
    return P.tfidf_top_words_by_product(verified)
