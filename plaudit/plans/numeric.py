"""Numeric CSV jobs over the ``metric_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators import numeric as N
from plaudit.sources.sinks import write_text_lines
from plaudit.sources.storage import new_run_dir
from plaudit.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_lines")


def column_min_max_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Range of every column position; written as ``position<TAB>min`` / ``position<TAB>max`` lines."""
    ranges = N.column_min_max(_lines(spark, data_dir))
    out = output_dir or new_run_dir(spark, "column_min_max")
    write_text_lines(N.min_max_lines(ranges), out)
    return N.parse_min_max_lines(spark.read.text(out))


def numeric_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field with its 1-based position and parsed value."""
    return N.numeric_cells(_lines(spark, data_dir))


def column_summary_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, non-number count, min, max, mean and stddev of every position."""
    return N.column_summary_stats(_lines(spark, data_dir))


def approx_column_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every position."""
    return N.approx_column_quantiles(_lines(spark, data_dir))
