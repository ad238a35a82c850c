"""Writing job results: one folder per rating, single sorted CSV files, text lines.

Every sink refuses to write over an existing folder unless the caller asks
for ``mode="overwrite"``, which replaces exactly that output folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that write and read text back unchanged: no trimming of leading
# or trailing spaces, quotes doubled inside quoted values.
CSV_ROUND_TRIP = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "quote": '"',
    "lineSep": "\n",
}
# Reading: only an absent value is NULL; a quoted empty value is empty text.
CSV_READ = CSV_ROUND_TRIP | {"nullValue": "\0"}


def write_partitioned_by_rating(
    df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet"
) -> None:
    """Store rows under one ``star_rating=<value>`` folder per rating.

    Later jobs that filter on the rating read only the folders they need
    (partition pruning).  NULL ratings get a folder of their own.
    """
    df.write.mode(mode).partitionBy("star_rating").format(fmt).save(path)


def write_single_csv(
    df: DataFrame, path: str, order: Sequence[Column | str], mode: str = "errorifexists"
) -> None:
    """Write one headerless CSV file whose rows follow ``order``.

    The result is gathered into one partition first and sorted there, so the
    file order is the requested order.  Meant for reports (aggregated,
    bounded output); large results belong in a partitioned table.
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode(mode).options(
        **CSV_ROUND_TRIP
    ).csv(path, header=False)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headerless CSV written by :func:`write_single_csv`."""
    return spark.read.options(**CSV_READ).csv(
        path, schema=schema, header=False, multiLine=True
    )


def write_text_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as plain text lines."""
    lines.write.mode(mode).text(path)


def write_rating_folders_as_text(
    df: DataFrame, path: str, value: Column, mode: str = "errorifexists"
) -> None:
    """One text folder per star rating, each line built by ``value``."""
    df.select("star_rating", value.alias("value")).write.mode(mode).partitionBy(
        "star_rating"
    ).text(path)


def tab_joined(*cols: Column | str) -> Column:
    """Columns joined by tabs, NULLs written as empty text."""
    return F.concat_ws(
        "\t", *[F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("")) for c in cols]
    )
