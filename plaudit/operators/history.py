"""How reviewers and reviews behave over time: sessions, versions, retention and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.operators.words import RATINGS
from plaudit.sources.review_tsv import REVIEW_COLUMNS
from plaudit.sources.storage import store_rows


def review_sessions(reviews: DataFrame, gap_days: int = 7, min_reviews: int = 5) -> DataFrame:
    """Each reviewer's runs of reviews written close together; long ones are bursts.

    A review dated at most ``gap_days`` after the reviewer's previous one belongs
    to the same session.  Reviews and products count once per session, so
    repeated and edited rows change nothing; undated rows are left out.
    """
    rows = reviews.where(F.col("review_date").isNotNull()).select(
        "customer_id", "review_date", "review_id", "product_id"
    ).distinct()
    by_date = Window.partitionBy("customer_id").orderBy("review_date")
    gap = F.datediff("review_date", F.lag("review_date").over(by_date))
    begins = F.coalesce(gap > gap_days, F.lit(True)).cast("int")
    numbered = rows.withColumn("begins", begins).withColumn(
        "session", F.sum("begins").over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy("customer_id", "session")
        .agg(
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
            F.count_distinct("review_id").alias("review_count"),
            F.count_distinct("product_id").alias("product_count"),
        )
        .drop("session")
        .withColumn("is_burst", F.col("review_count") >= min_reviews)
    )


def review_versions(reviews: DataFrame) -> DataFrame:
    """Every version of each review, with the lines that opened and replaced it.

    Lines follow each other by (file_name, line_no).  A line opens a version when
    any of the review's fields differs from the line before; a current version
    has no ``to_file`` and ``to_line``.
    """
    by_line = Window.partitionBy("review_id").orderBy("file_name", "line_no")
    content = F.struct(*REVIEW_COLUMNS)
    marked = reviews.where(F.col("review_id").isNotNull()).withColumn(
        "before", F.lag(content).over(by_line)
    )
    opened = marked.where(~content.eqNullSafe(F.col("before")))
    return opened.select(
        "review_id",
        F.row_number().over(by_line).alias("version"),
        F.col("file_name").alias("from_file"),
        F.col("line_no").alias("from_line"),
        F.lead("file_name").over(by_line).alias("to_file"),
        F.lead("line_no").over(by_line).alias("to_line"),
        "product_id",
        "star_rating",
        "review_headline",
        "review_body",
        "review_date",
    )


def rating_before_review(reviews: DataFrame) -> DataFrame:
    """Every dated review beside the number and mean of its product's earlier ratings.

    Only days before the review's own count, and only ratings from 1 to 5.  Ratings
    are summed per day first, so windows run over a product's days and the reviews
    of a popular product can be spread over many tasks.
    """
    dated = reviews.where(F.col("review_date").isNotNull())
    stars = F.when(F.col("star_rating").isin(*RATINGS), F.col("star_rating"))
    days = dated.groupBy("product_id", "review_date").agg(F.count(stars).alias("n"), F.sum(stars).alias("stars"))
    earlier = Window.partitionBy("product_id").orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    before = store_rows(
        days.select(
            "product_id",
            "review_date",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("reviews_before"),
            F.sum("stars").over(earlier).alias("stars_before"),
        ),
        "ratings-before",
    )
    return dated.join(before, ["product_id", "review_date"]).select(
        "review_id",
        "product_id",
        "review_date",
        "star_rating",
        "reviews_before",
        F.when(F.col("reviews_before") > 0, F.col("stars_before") / F.col("reviews_before")).alias("avg_before"),
    )


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Per year of first reviews and year since, how many of its reviewers still write.

    Years in which nobody of the cohort wrote are included, up to the table's last year.
    """
    year = F.year("review_date")
    years = reviews.where(year.isNotNull()).groupBy("customer_id").agg(F.collect_set(year).alias("years"))
    first = F.array_min("years").alias("cohort_year")
    active = store_rows(
        years.select(first, F.explode("years").alias("year")).groupBy("cohort_year", "year").agg(
            F.count("*").alias("active")
        ),
        "active-reviewers",
    )
    cohorts = active.where("year = cohort_year").select("cohort_year", F.col("active").alias("cohort_size"))
    last = active.agg(F.max("year")).first()[0]
    grid = cohorts.select("*", F.explode(F.sequence("cohort_year", F.lit(last).cast("int"))).alias("year"))
    found = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_year", "year"], "left").select(
        "cohort_year",
        (F.col("year") - F.col("cohort_year")).alias("years_since"),
        "cohort_size",
        found.alias("active_reviewers"),
        (found / F.col("cohort_size")).alias("retention"),
    )


def category_paths(reviews: DataFrame, min_share: float = 0.02, min_reviewers: int = 10) -> DataFrame:
    """Orders of two or more categories in which enough reviewers moved through them.

    Paths grow by one category at a time from those that enough reviewers follow.
    For each reviewer only the earliest day on which a path can be completed is
    kept, as every continuation from a later day also continues from that one.
    """
    visits = reviews.where(F.col("review_date").isNotNull() & F.col("product_category").isNotNull())
    days = store_rows(
        visits.groupBy("customer_id", F.col("product_category").alias("category")).agg(
            F.array_sort(F.collect_set("review_date")).alias("days")
        ),
        "category-days",
    )
    least = max(min_reviewers, min_share * days.select("customer_id").distinct().count())

    def enough(reached: DataFrame) -> DataFrame:
        followed = reached.groupBy("path").agg(F.count("*").alias("reviewer_count"))
        return store_rows(followed.where(F.col("reviewer_count") >= least), "frequent-paths")

    reached = store_rows(
        days.select("customer_id", F.array("category").alias("path"), F.col("days")[0].alias("day")), "paths"
    )
    found = enough(reached)
    levels = []
    while not found.isEmpty():
        levels.append(found)
        later = F.array_min(F.filter("days", lambda d: d > F.col("day")))
        longer = (
            reached.join(found.select("path"), "path", "left_semi")
            .join(days, "customer_id")
            .where(~F.array_contains("path", F.col("category")))
            .select("customer_id", F.array_append("path", F.col("category")).alias("path"), later.alias("day"))
        )
        reached = store_rows(longer.where(F.col("day").isNotNull()), "paths")
        found = enough(reached)
    paths = found
    for level in levels[1:]:
        paths = paths.union(level)

    # Reviewers are counted per set of categories, so that few rows meet the paths.
    profiles = days.groupBy("customer_id").agg(F.array_sort(F.collect_set("category")).alias("profile"))
    profiles = store_rows(profiles.groupBy("profile").agg(F.count("*").alias("n")), "category-profiles")
    sets = paths.select(F.array_sort("path").alias("members")).distinct()
    holders = (
        sets.select("members", F.explode("members").alias("category"))
        .join(profiles.select("profile", "n", F.explode("profile").alias("category")), "category")
        .groupBy("members", "profile")
        .agg(F.count("*").alias("common"), F.first("n").alias("n"))
        .where(F.col("common") == F.size("members"))
        .groupBy("members")
        .agg(F.sum("n").alias("holders"))
    )
    return paths.join(holders, F.array_sort("path") == F.col("members")).select(
        "path", "reviewer_count", (F.col("reviewer_count") / F.col("holders")).alias("order_share")
    )
