"""Numeric CSV columns: unpivot, range, profile and quantiles.

Lines are comma-separated numbers of any width and no header.  Each line is
split into positioned fields with ``posexplode``; every per-column result is
then an aggregation keyed by the column position.  There are only a few
positions, so each is a hot key, but the aggregations here are all
map-side combinable: each task sends one partial row per position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.parse import parse_double_keep_nan, parse_finite_double


def numeric_fields(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(column_index, field)`` for every field of every non-empty line (1-based)."""
    rows = lines.where(F.col(column) != "")
    return rows.select(F.posexplode(F.split(F.col(column), ",", -1)).alias("pos", "field")).select(
        (F.col("pos") + 1).cast("int").alias("column_index"), "field"
    )


def numeric_cells(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per field: position and value (NaN kept, NULL when unreadable)."""
    return numeric_fields(lines, column).select(
        "column_index", parse_double_keep_nan("field").alias("value")
    )


def column_numbers(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(column_index, value)`` for fields that are finite numbers."""
    cells = numeric_fields(lines, column).select(
        "column_index", parse_finite_double("field").alias("value")
    )
    return cells.where(F.col("value").isNotNull())


def min_max_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Minimum and maximum of ``value`` per ``key`` in one pass."""
    return df.groupBy(key).agg(F.min(value).alias("min_value"), F.max(value).alias("max_value"))


def column_min_max(lines: DataFrame, column: str = "line") -> DataFrame:
    """True minimum and maximum of every column position holding a number."""
    return min_max_by_key(column_numbers(lines, column), "column_index", "value")


def column_summary_stats(lines: DataFrame, column: str = "line") -> DataFrame:
    """Per position: number and non-number field counts, min, max, mean, sample stddev."""
    cells = numeric_fields(lines, column).select(
        "column_index", parse_finite_double("field").alias("value")
    )
    return cells.groupBy("column_index").agg(
        F.count("value").alias("numeric_count"),
        (F.count(F.lit(1)) - F.count("value")).alias("other_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )


def approx_column_quantiles(
    lines: DataFrame, column: str = "line", accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles per position (values drawn from the column).

    ``percentile_approx`` keeps a mergeable quantile sketch per position; its
    rank error is at most ``1 / accuracy`` of the column's size.
    """
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        column_numbers(lines, column)
        .groupBy("column_index")
        .agg(q.alias("q"))
        .select(
            "column_index",
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
        )
    )


def min_max_lines(ranges: DataFrame) -> DataFrame:
    """``position<TAB>min`` then ``position<TAB>max`` text lines for each position."""
    idx = F.col("column_index").cast("string")
    return ranges.select(
        F.explode(
            F.array(
                F.concat_ws("\t", idx, F.col("min_value").cast("string")),
                F.concat_ws("\t", idx, F.col("max_value").cast("string")),
            )
        ).alias("value")
    )


def parse_min_max_lines(lines: DataFrame) -> DataFrame:
    """Read ``position<TAB>value`` lines back into one range row per position."""
    parts = F.split("value", "\t")
    values = lines.select(
        parts[0].cast("int").alias("column_index"), parts[1].cast("double").alias("v")
    )
    return values.groupBy("column_index").agg(
        F.min("v").alias("min_value"), F.max("v").alias("max_value")
    )
