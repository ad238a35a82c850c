"""Approximate statistics and sampling jobs over the typed review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators import approx as A
from plaudit.sources.tables import read_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def approx_distinct_customers_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per product id."""
    return A.approx_distinct_customers_by_product(_reviews(spark, data_dir))


def approx_top_words_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent non-stop body words per rating."""
    stop = read_table(spark, data_dir, "stop_words")
    return A.approx_top_words_by_rating(_reviews(spark, data_dir), stop)


def approx_vocabulary_size_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-stop body words per rating."""
    stop = read_table(spark, data_dir, "stop_words")
    return A.approx_vocabulary_size_by_rating(_reviews(spark, data_dir), stop)


def approx_vote_quantiles_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate total-vote percentiles per category."""
    return A.approx_vote_quantiles_by_category(_reviews(spark, data_dir))


def stratified_review_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five percent Bernoulli sample within each rating stratum."""
    return A.stratified_review_sample(_reviews(spark, data_dir))


def customer_product_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of products linked through shared reviewers."""
    from plaudit.operators.graph import customer_product_components

    return customer_product_components(_reviews(spark, data_dir))


def product_co_review_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of products in the shared-reviewer graph."""
    from plaudit.operators.graph import co_review_pagerank

    return co_review_pagerank(_reviews(spark, data_dir))
