"""Rings of reviewers who keep reviewing the same products at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.operators.graph import connected_components
from plaudit.sources.storage import store_rows


def _accompanied(visits: DataFrame, min_products: int, max_days: int) -> DataFrame:
    """The ``customer_id, product_id, day`` that can count towards a link.

    A visit counts only if another customer came to the product within ``max_days``,
    and only for customers with ``min_products`` such products.  What goes takes
    others along, so this is repeated until little changes; it only saves work.
    Windows run over the days of a product, not over its visits.
    """
    by_day = Window.partitionBy("product_id").orderBy("day").rangeBetween(-max_days, max_days)
    size = visits.count()
    while True:
        days = visits.groupBy("product_id", "day").agg(
            F.min("customer_id").alias("low"), F.max("customer_id").alias("high")
        )
        company = days.withColumns({"low": F.min("low").over(by_day), "high": F.max("high").over(by_day)})
        company = store_rows(company.where("low < high").select("product_id", "day"), "shared-days")
        left = store_rows(visits.join(company, ["product_id", "day"]), "shared-visits")
        active = left.groupBy("customer_id").agg(F.count_distinct("product_id").alias("n")).where(
            F.col("n") >= min_products
        )
        visits = store_rows(left.join(store_rows(active.drop("n"), "active-reviewers"), "customer_id"), "shared-visits")
        before, size = size, visits.count()
        if size >= 0.9 * before:
            return visits


def reviewer_links(reviews: DataFrame, min_products: int = 3, max_days: int = 30) -> DataFrame:
    """Pairs ``a < b`` of customers who reviewed ``min_products`` products close together.

    Each customer's products are ordered from rare to frequent.  Two customers who
    share ``min_products`` of them share one that isn't among the last
    ``min_products`` - 1 of either, so hardly anyone meets others at a popular product.
    """
    dated = reviews.where(F.col("review_date").isNotNull())
    day = F.datediff("review_date", F.lit("1970-01-01").cast("date")).alias("day")
    visits = store_rows(dated.select("customer_id", "product_id", day).distinct(), "visits")
    visits = _accompanied(visits, min_products, max_days)
    pairs = store_rows(visits.select("customer_id", "product_id").distinct(), "review-pairs")
    popularity = store_rows(pairs.groupBy("product_id").agg(F.count("*").alias("popularity")), "popularity")
    order = Window.partitionBy("customer_id").orderBy(F.desc("popularity"), F.desc("product_id"))
    meeting = pairs.join(popularity, "product_id").withColumn("place", F.row_number().over(order))
    meeting = store_rows(meeting.where(F.col("place") >= min_products).select("customer_id", "product_id"), "meetings")

    # Days at most max_days apart lie in the same span or in neighbouring ones.
    span = F.floor(F.col("day") / (max_days + 1))
    met = visits.join(meeting, ["customer_id", "product_id"]).withColumn("span", span)
    here = met.select("product_id", "span", F.col("customer_id").alias("a"), F.col("day").alias("day_a"))
    around = met.select(
        "product_id",
        F.explode(F.array(F.col("span") - 1, F.col("span"), F.col("span") + 1)).alias("span"),
        F.col("customer_id").alias("b"),
        F.col("day").alias("day_b"),
    )
    near = F.abs(F.col("day_a") - F.col("day_b")) <= max_days
    candidates = store_rows(
        here.join(around, ["product_id", "span"]).where(near & F.expr("a < b")).select("a", "b").distinct(),
        "reviewer-pairs",
    )
    left, right = (
        visits.select("product_id", F.col("customer_id").alias(side), F.col("day").alias(f"day_{side}")) for side in "ab"
    )
    shared = candidates.join(left, "a").join(right, ["b", "product_id"]).where(near)
    return (
        shared.groupBy("a", "b")
        .agg(F.count_distinct("product_id").alias("n"))
        .where(F.col("n") >= min_products)
        .select("a", "b")
    )


def dense_core(links: DataFrame, min_links: int) -> DataFrame:
    """The links ``a, b`` left when nodes with under ``min_links`` links go, again and again."""
    both = store_rows(links.union(links.select("b", "a")).distinct(), "core-links")
    while True:
        loose = both.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") < min_links)
        loose = store_rows(loose.select("a"), "loose-nodes")
        if loose.isEmpty():
            return both.where("a < b")
        kept = both.join(loose, "a", "left_anti").join(loose.withColumnRenamed("a", "b"), "b", "left_anti")
        both = store_rows(kept.select("a", "b"), "core-links")


def reviewer_rings(
    reviews: DataFrame, min_products: int = 3, max_days: int = 30, min_links: int = 2
) -> DataFrame:
    """Customers in connected groups where each is linked to ``min_links`` others or more.

    ``ring_id`` is the smallest customer of the ring.  Undated rows are left out;
    repeated rows change nothing.
    """
    core = store_rows(dense_core(reviewer_links(reviews, min_products, max_days), min_links), "core-links")
    members = store_rows(connected_components(core), "ring-members")
    sizes = store_rows(members.groupBy("component").agg(F.count("*").alias("ring_size")), "ring-sizes")
    degrees = core.select("a").union(core.select("b")).groupBy(F.col("a").alias("node")).agg(F.count("*").alias("link_count"))
    return members.join(sizes, "component").join(degrees, "node").select(
        F.col("node").alias("customer_id"), F.col("component").alias("ring_id"), "ring_size", "link_count"
    )
