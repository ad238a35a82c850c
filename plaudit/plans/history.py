"""Jobs on the history of reviewers and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators.history import review_sessions, review_versions
from plaudit.plans.report import tsv_reviews
from plaudit.sources.storage import new_run_dir
from plaudit.sources.tables import read_table


def review_sessions_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of reviews per reviewer; bursts of many reviews are a sign of spam."""
    return review_sessions(read_table(spark, data_dir, "product_reviews"))


def review_version_history_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table of all review versions found in the incoming files."""
    path = output_dir or new_run_dir(spark, "review_version_history")
    review_versions(tsv_reviews(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)
