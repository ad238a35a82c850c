"""Data-quality reports and repairs for the review table.

Repeated rows, reused review ids, missing values and inconsistent titles are
all found with ``groupBy`` over the columns that define them, with map-side
partial aggregation first.  Where only the identity of a whole row matters,
a fingerprint of the row travels instead of the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaudit.operators.ranking import top_one
from plaudit.sources.review_tsv import REVIEW_COLUMNS


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct review row; all 15 columns compared, NULLs equal.

    Rows that differ in any column stay, even under one review id.  Each task
    removes its own repeats before the shuffle.
    """
    return reviews.select(*REVIEW_COLUMNS).dropDuplicates()


def row_fingerprint(columns) -> F.Column:
    """SHA-256 of a row's values in a form that tells NULL from empty text."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def duplicate_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids in two or more rows: row count and number of distinct versions.

    Versions are compared through a SHA-256 fingerprint of all 15 columns
    (NULLs distinct from empty text), so the shuffles move an id and a
    32-byte digest per row instead of whole review texts.  Counts per
    (id, fingerprint) are combined map-side before the shuffle.
    """
    prints = reviews.select("review_id", row_fingerprint(REVIEW_COLUMNS).alias("fp"))
    versions = prints.groupBy("review_id", "fp").agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("review_id")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("row_count") >= 2)
    )


def column_null_profile(reviews: DataFrame) -> DataFrame:
    """Per column: NULL rows, rows holding exactly the empty string, and all rows.

    One aggregation pass computes every count; the single result row is then
    unpivoted into one row per column.
    """
    fields = {f.name: f.dataType for f in reviews.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_total")]
    for name in fields:
        aggs.append(F.count(F.when(F.col(name).isNull(), 1)).alias(f"{name}__null"))
        if isinstance(fields[name], T.StringType):
            aggs.append(F.count(F.when(F.col(name) == "", 1)).alias(f"{name}__empty"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{name}__empty"))
    wide = reviews.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__null").alias("null_count"),
                    F.col(f"{name}__empty").alias("empty_count"),
                )
                for name in fields
            ]
        )
    )
    return wide.select(rows.alias("r"), "_total").select(
        "r.column_name", "r.null_count", "r.empty_count", F.col("_total").alias("total_rows")
    )


def title_variants_by_product_id(reviews: DataFrame) -> DataFrame:
    """Product ids listed under two or more distinct titles, with the sorted titles."""
    pairs = reviews.where(F.col("product_title").isNotNull()).select("product_id", "product_title").distinct()
    return (
        pairs.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("title_count"),
            F.sort_array(F.collect_list("product_title")).alias("titles"),
        )
        .where(F.col("title_count") >= 2)
    )


def latest_by_review_id(reviews: DataFrame) -> DataFrame:
    """Per review id, the row of its last line in (file_name, line_no) order."""
    keyed = reviews.where(F.col("review_id").isNotNull())
    return top_one(keyed, ["review_id"], [F.desc("file_name"), F.desc("line_no")])


def first_by_review_id(reviews: DataFrame) -> DataFrame:
    """Per review id, the row of its first line in (file_name, line_no) order."""
    keyed = reviews.where(F.col("review_id").isNotNull())
    return top_one(keyed, ["review_id"], [F.asc("file_name"), F.asc("line_no")])
