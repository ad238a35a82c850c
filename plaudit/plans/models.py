"""Model-training and text-similarity jobs over the typed review table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators import models as M
from plaudit.operators.near_duplicates import near_duplicate_groups
from plaudit.sources.storage import new_run_dir
from plaudit.sources.tables import read_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def rating_classifier_from_text_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train a text-to-rating classifier, save it, and score the held-out reviews."""
    model_dir = os.path.join(output_dir or new_run_dir(spark, "rating_classifier_from_text"), "model")
    return M.rating_classifier(_reviews(spark, data_dir), model_dir)


def helpfulness_classifier_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train a helpfulness classifier, save it, and score the held-out reviews."""
    model_dir = os.path.join(output_dir or new_run_dir(spark, "helpfulness_classifier"), "model")
    return M.helpfulness_classifier(_reviews(spark, data_dir), model_dir)


def review_topic_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent topics of review bodies and each review's topic mixture."""
    return M.topic_model(_reviews(spark, data_dir), read_table(spark, data_dir, "stop_words"))


def word_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned vector for every frequent review word."""
    return M.word_embeddings(_reviews(spark, data_dir), read_table(spark, data_dir, "stop_words"))


def review_kmeans_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of reviews with similar word usage."""
    return M.kmeans_clusters(_reviews(spark, data_dir))


def near_duplicate_review_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of reviews whose bodies are nearly the same text."""
    return near_duplicate_groups(_reviews(spark, data_dir))
