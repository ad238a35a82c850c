"""Jobs on reviewers: whom to trust, what to offer them, who works together, how they move on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators.bundles import product_bundles
from plaudit.operators.fair_ratings import fair_ratings
from plaudit.operators.history import category_paths, rating_before_review, reviewer_retention
from plaudit.operators.recommendations import recommend_products
from plaudit.operators.rings import reviewer_rings
from plaudit.sources.storage import new_run_dir
from plaudit.sources.tables import read_table


def customer_product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every reviewer, learned from the reviews whose id ends in a letter.

    The others are held out, so that the recommendations can be judged by them.
    """
    reviews = read_table(spark, data_dir, "product_reviews")
    return recommend_products(reviews.where(~F.col("review_id").rlike("[0-9]$")))


def fair_product_ratings_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write fair ratings of products and the reliability of reviewers; return the ratings."""
    products, reviewers = fair_ratings(read_table(spark, data_dir, "product_reviews"))
    out = output_dir or new_run_dir(spark, "fair_product_ratings")
    reviewers.write.parquet(os.path.join(out, "reviewers"))
    products.write.parquet(os.path.join(out, "products"))
    return spark.read.parquet(os.path.join(out, "products"))


def product_bundles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that many of the same people reviewed, for bundle offers."""
    return product_bundles(read_table(spark, data_dir, "product_reviews"))


def reviewer_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of reviewers who keep reviewing the same products at the same time."""
    return reviewer_rings(read_table(spark, data_dir, "product_reviews"))


def rating_before_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review beside the rating its product had before that day."""
    return rating_before_review(read_table(spark, data_dir, "product_reviews"))


def reviewer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each year's new reviewers still write in later years."""
    return reviewer_retention(read_table(spark, data_dir, "product_reviews"))


def category_paths_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical orders in which reviewers move from category to category."""
    return category_paths(read_table(spark, data_dir, "product_reviews"))
