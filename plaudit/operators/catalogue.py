"""One agreed title, category and parent per product, from reviews that may disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DESCRIBING = ("product_title", "product_parent", "product_category")


def described_values(reviews: DataFrame) -> DataFrame:
    """How many lines give a product each ``value`` of each describing column, and the latest of them."""
    entries = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in DESCRIBING))
    return (
        reviews.where(F.col("product_id").isNotNull())
        .select("product_id", "file_name", "line_no", F.inline(entries))
        .where(F.col("value").isNotNull())
        .groupBy("product_id", "column_name", "value")
        .agg(F.count("*").alias("lines"), F.max(F.struct("file_name", "line_no")).alias("latest"))
    )


def conflicting_values(values: DataFrame) -> DataFrame:
    """The values of :func:`described_values` where a product has several for one column."""
    column = Window.partitionBy("product_id", "column_name")
    return (
        values.withColumn("versions", F.count("*").over(column))
        .where("versions > 1")
        .select("product_id", "column_name", "value", "lines")
    )


def product_catalogue(reviews: DataFrame, values: DataFrame) -> DataFrame:
    """Per product: its most frequent title, parent and category, its reviews and their dates.

    ``values`` comes from :func:`described_values`.  Of equally frequent values the one
    on the latest line wins.  Lines without a product id don't count.
    """
    chosen = values.groupBy("product_id").agg(
        *(
            F.max_by("value", F.when(F.col("column_name") == c, F.struct("lines", "latest"))).alias(c)
            for c in DESCRIBING
        )
    )
    facts = (
        reviews.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_distinct("review_id").alias("review_count"),
            F.min("review_date").alias("first_review"),
            F.max("review_date").alias("last_review"),
        )
    )
    return facts.join(chosen, "product_id", "left").select(
        "product_id",
        "product_title",
        F.col("product_parent").cast("long").alias("product_parent"),
        "product_category",
        "review_count",
        "first_review",
        "last_review",
    )
