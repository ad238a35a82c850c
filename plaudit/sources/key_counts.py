"""Saved word-count files: ``<rating><word><TAB><count>`` text lines.

The first stage of the rating job stores its counts in this form and the
second stage reads them back.  Reading is lenient by design: lines without
a tab, with an unreadable count, with no word or with a rating other than
1 to 5 are ignored, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.parse import parse_integer
from plaudit.functions.text import key_rating, key_word, rating_word_key


def parse_key_count_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(key, word_count)`` from ``key<TAB>count`` lines; unreadable lines dropped."""
    line = F.col(column)
    tab = F.instr(line, "\t")
    parsed = lines.select(
        F.when(tab > 0, F.substring_index(line, "\t", 1)).alias("key"),
        F.when(tab > 0, parse_integer(F.substr(line, tab + 1), "bigint")).alias("word_count"),
    )
    return parsed.where(F.col("key").isNotNull() & F.col("word_count").isNotNull())


def split_rating_keys(key_counts: DataFrame) -> DataFrame:
    """``(star_rating, word, word_count)`` candidates from packed keys.

    Only keys whose first character is 1 to 5 and that carry a word qualify.
    """
    rating = key_rating("key")
    return key_counts.where(rating.isin("1", "2", "3", "4", "5") & (key_word("key") != "")).select(
        rating.cast("int").alias("star_rating"),
        key_word("key").alias("word"),
        "word_count",
    )


def scan_key_counts(spark: SparkSession, path: str) -> DataFrame:
    """Load saved ``key<TAB>count`` files as ``(key, word_count)``."""
    return parse_key_count_lines(spark.read.text(path, lineSep="\n"), "value")


def key_count_lines(counts: DataFrame) -> DataFrame:
    """Format ``(star_rating, word, word_count)`` as ``(key, value)`` text lines."""
    key = rating_word_key("star_rating", "word")
    return counts.select(
        key.alias("key"), F.concat(key, F.lit("\t"), F.col("word_count").cast("string")).alias("value")
    )


def write_key_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write unquoted ``key<TAB>count`` lines, key-sorted within each file.

    By default the write fails if ``path`` exists, so earlier results are
    never silently replaced.
    """
    lines = key_count_lines(counts).sortWithinPartitions("key").select("value")
    lines.write.mode(mode).text(path)
