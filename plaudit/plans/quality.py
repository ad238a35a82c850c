"""Ingest and data-quality jobs: typed table with quarantine, validation, duplicates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators import quality as Q
from plaudit.sources.review_tsv import (
    REVIEW_COLUMNS,
    parse_review_lines,
    review_tsv_validation_summary,
    typed_review_rows,
)
from plaudit.sources.storage import new_run_dir
from plaudit.sources.tables import read_table

INGEST_COLUMNS = ("file_name", "line_no", *REVIEW_COLUMNS)
LATEST_COLUMNS = (
    "review_id",
    "file_name",
    "line_no",
    "marketplace",
    "customer_id",
    "product_id",
    "product_title",
    "star_rating",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)


def ingest_review_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the typed review table and the quarantine of malformed lines.

    The lines are parsed once: the typed table (with each line's
    ``quarantine_reason``) is written first, and the quarantine is then cut
    from the stored table rather than by parsing again.  A rerun into the same
    folder replaces both outputs.  Returns the stored typed rows.
    """
    spark = lines.sparkSession
    table_dir = os.path.join(output_dir, "reviews")
    quarantine_dir = os.path.join(output_dir, "quarantine")
    parse_review_lines(lines).write.mode("overwrite").parquet(table_dir)
    stored = spark.read.parquet(table_dir)
    stored.where(F.col("quarantine_reason").isNotNull()).select(
        "file_name", "line_no", F.col("quarantine_reason").alias("reason")
    ).write.mode("overwrite").parquet(quarantine_dir)
    return stored.select(*INGEST_COLUMNS)


def review_tsv_ingest_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw review TSV lines to the typed review table, with a quarantine."""
    lines = read_table(spark, data_dir, "review_tsv_lines")
    return ingest_review_lines(lines, output_dir or new_run_dir(spark, "review_tsv_ingest"))


def review_tsv_validation_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incoming file: header, empty, short, bad-value and good line counts."""
    return review_tsv_validation_summary(read_table(spark, data_dir, "review_tsv_lines"))


def typed_review_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified reviews from raw TSV lines as (title, rating, body)."""
    lines = read_table(spark, data_dir, "review_tsv_lines")
    return typed_review_rows(parse_review_lines(lines))


def upsert_review_lines(lines: DataFrame, table_dir: str) -> DataFrame:
    """Add raw review lines to the review table; return its current rows.

    The table keeps the latest line of every review id of each run.  Its current rows are
    the latest of those, so lines that are added again, as after a stop, change nothing.
    """
    reviews = parse_review_lines(lines).where(F.col("review_id").isNotNull())
    Q.latest_by_review_id(reviews.select(*LATEST_COLUMNS)).write.mode("append").parquet(table_dir)
    return latest_reviews(lines.sparkSession, table_dir)


def latest_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current rows of the table that :func:`upsert_review_lines` writes."""
    return Q.latest_by_review_id(spark.read.parquet(table_dir))


def review_latest_by_id_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert all raw review lines into a table keyed by review id."""
    lines = read_table(spark, data_dir, "review_tsv_lines")
    table_dir = output_dir or new_run_dir(spark, "review_latest_by_id")
    return upsert_review_lines(lines, table_dir).select(*LATEST_COLUMNS)


def dedup_reviews_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the review table without verbatim repeated rows."""
    out = output_dir or new_run_dir(spark, "dedup_reviews")
    Q.dedup_reviews(read_table(spark, data_dir, "product_reviews")).write.parquet(out)
    return spark.read.parquet(out)


def duplicate_review_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids in several rows, with their number of distinct versions."""
    return Q.duplicate_review_ids(read_table(spark, data_dir, "product_reviews"))


def column_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and empty-text counts for every review column."""
    return Q.column_null_profile(read_table(spark, data_dir, "product_reviews"))


def title_variants_by_product_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids listed under more than one title."""
    return Q.title_variants_by_product_id(read_table(spark, data_dir, "product_reviews"))
