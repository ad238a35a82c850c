"""Titles that are probably one product spelt differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.sources.storage import store_rows

#: Characters of a title fragment, most edits of a match, and characters of a title per edit.
FRAGMENT, MAX_EDITS, CHARS_PER_EDIT = 5, 2, 10


def _similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different lower-case ``name`` within the allowed ``edits``.

    An edit destroys ``FRAGMENT`` fragments at most.  So if a title's fragments are
    ordered from rare to frequent, two matching titles share one of their first
    ``FRAGMENT`` * edits + 1, and titles that share only a common ending don't meet.
    Titles with fewer different fragments may lose them all, so they also meet one another.
    """
    known = names.withColumns(
        {
            "size": F.length("name"),
            "digits": F.regexp_replace("name", "[^0-9]", ""),
            "edits": F.least(F.lit(MAX_EDITS), F.floor(F.length("name") / CHARS_PER_EDIT)),
        }
    ).where("edits > 0")
    starts = F.sequence(F.lit(1), F.col("size") - FRAGMENT + 1)
    parts = F.array_distinct(F.transform(starts, lambda i: F.substr("name", i, F.lit(FRAGMENT))))
    cut = store_rows(known.select("*", F.explode(parts).alias("fragment")), "title-fragments")
    counts = store_rows(cut.groupBy("fragment").agg(F.count("*").alias("titles")), "fragment-counts")
    rare_first = Window.partitionBy("name").orderBy("titles", "fragment")
    needed = FRAGMENT * F.col("edits") + 1
    kept = (
        cut.join(counts, "fragment")
        .withColumn("place", F.row_number().over(rare_first))
        .where(F.col("place") <= needed)
        .drop("place", "titles")
    )
    few = known.where(F.size(parts) < needed).withColumn("fragment", F.lit(""))
    meeting = store_rows(kept.unionByName(few), "title-keys")
    left, right = (
        meeting.select("fragment", "digits", F.col("name").alias(side), F.col("size").alias(f"size_{side}")) for side in "ab"
    )
    near = F.abs(F.col("size_a") - F.col("size_b")) <= MAX_EDITS
    pairs = left.join(right, ["fragment", "digits"]).where(F.expr("a < b") & near)
    edits = F.levenshtein("a", "b", MAX_EDITS)
    shorter = F.least("size_a", "size_b")
    return (
        pairs.select("a", "b", shorter.alias("shorter"))
        .distinct()
        .withColumn("edits", edits)
        .where((F.col("edits") >= 0) & (CHARS_PER_EDIT * F.col("edits") <= F.col("shorter")))
        .select("a", "b", "edits")
    )


def title_matches(reviews: DataFrame) -> DataFrame:
    """Pairs of titles at most two edits apart, with their numbers of reviews.

    Case doesn't count as an edit.  There is one edit at most per ten characters of
    the shorter title, and both must hold the same digits, as 'Part 1' and 'Part 2'
    are different products.
    """
    titles = reviews.where(F.col("product_title").isNotNull()).groupBy(F.col("product_title").alias("title"))
    titles = store_rows(titles.agg(F.count("*").alias("n")).withColumn("name", F.lower("title")), "titles")
    names = titles.select("name").distinct()
    same = names.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(0).alias("edits"))
    left, right = (
        titles.select(F.col("name").alias(side), F.col("title").alias(f"title_{side}"), F.col("n").alias(f"n_{side}"))
        for side in "ab"
    )
    pairs = store_rows(same.union(_similar_names(names)), "name-pairs").join(left, "a").join(right, "b")
    in_order = F.col("title_a") < F.col("title_b")
    return pairs.where(in_order | ((F.col("edits") > 0) & (F.col("title_a") != F.col("title_b")))).select(
        F.least("title_a", "title_b").alias("title_a"),
        F.greatest("title_a", "title_b").alias("title_b"),
        "edits",
        F.when(in_order, F.col("n_a")).otherwise(F.col("n_b")).alias("reviews_a"),
        F.when(in_order, F.col("n_b")).otherwise(F.col("n_a")).alias("reviews_b"),
    )
