"""Descriptive statistics jobs over the typed review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators import profiles as S
from plaudit.sources.tables import read_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def category_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, verified volume, mean rating and distinct products per category."""
    return S.category_rating_stats(_reviews(spark, data_dir))


def rating_distribution_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews at each star level per product id."""
    return S.rating_distribution_by_product(_reviews(spark, data_dir))


def helpfulness_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpful and total votes per star rating."""
    return S.helpfulness_by_rating(_reviews(spark, data_dir))


def monthly_product_rating_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review count and mean rating per product id."""
    return S.monthly_product_rating_trend(_reviews(spark, data_dir))


def rolling_product_rating_90d_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 90-day review count and mean rating per product and review day."""
    return S.rolling_product_rating(_reviews(spark, data_dir), 90)


def customer_review_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer activity summary."""
    return S.customer_review_activity(_reviews(spark, data_dir))


def marketplace_year_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, verified volume and mean rating per marketplace and year."""
    return S.marketplace_year_summary(_reviews(spark, data_dir))


def category_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most reviewed product ids per category."""
    return S.category_top_products(_reviews(spark, data_dir))


def customer_rating_deviation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each active reviewer rates above or below product means."""
    return S.customer_rating_deviation(_reviews(spark, data_dir))


def verified_rating_gap_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified versus unverified mean rating per product id."""
    return S.verified_rating_gap_by_product(_reviews(spark, data_dir))
