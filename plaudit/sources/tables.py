"""Loading the stored Parquet tables a job reads.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Jobs name only the columns they use; Catalyst prunes the rest at the scan and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REVIEW_TABLES = (
    "product_reviews",
    "review_tsv_lines",
    "word_count_lines",
    "metric_lines",
    "stop_words",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table lazily."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names=REVIEW_TABLES) -> None:
    """Register each table as a temporary view of the same name, for SQL users."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
