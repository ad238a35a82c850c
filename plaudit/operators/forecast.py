"""How many reviews each product will get in the next months.

A product's level is the mean of its monthly reviews in which older months weigh less.
How fast weights fall, and how levels translate into reviews one, two and three months on,
is learned by least squares from the last known months of all products.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months ahead, and candidates for the months after which a review weighs half.
AHEAD, HALF_LIVES = 3, (1, 2, 4, 8, 16, 32)


def _months_before(month: datetime.date) -> Column:
    return F.round(F.months_between(F.lit(month), "month")).cast("int")


def _levels(monthly: DataFrame, start: datetime.date) -> DataFrame:
    """Each product's levels before ``start``, one per half-life; products without earlier reviews are absent."""
    age = _months_before(start)
    levels = (F.sum(F.col("n") * F.pow(F.lit(0.5), age / life)) * (1 - 0.5 ** (1 / life)) for life in HALF_LIVES)
    return monthly.where(F.col("month") < F.lit(start)).groupBy("product_id").agg(F.array(*levels).alias("levels"))


def _learned(monthly: DataFrame, start: datetime.date) -> dict[int, tuple[int, float, float]]:
    """Per month ahead: the best half-life's place, and the line that turns its level into reviews.

    Learned from the ``AHEAD`` months from ``start`` on.
    """
    later = monthly.where(F.col("month") >= F.lit(start)).select(
        "product_id", (1 - _months_before(start)).alias("ahead"), "n"
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(AHEAD))).alias("ahead")
    cases = (
        _levels(monthly, start)
        .select("product_id", "levels", steps)
        .join(later, ["product_id", "ahead"], "left")
        .select("ahead", F.coalesce("n", F.lit(0)).alias("n"), F.posexplode("levels").alias("place", "level"))
    )
    fits = cases.groupBy("ahead", "place").agg(
        F.regr_slope("n", "level").alias("slope"),
        F.avg("level").alias("level"),
        F.avg("n").alias("mean"),
        F.coalesce(F.regr_r2("n", "level"), F.lit(0.0)).alias("fit"),
    )
    best = {}
    for row in fits.orderBy("fit", F.desc("place")).collect():  # one row per month ahead and half-life
        slope = row.slope or 0.0
        best[row.ahead] = row.place, slope, row.mean - slope * row.level
    return best


def _month(date: datetime.date, later: int) -> datetime.date:
    months = date.year * 12 + date.month - 1 + later
    return datetime.date(months // 12, months % 12 + 1, 1)


def forecast_reviews(reviews: DataFrame, start: datetime.date) -> DataFrame:
    """Expected reviews of each product in the three months from ``start`` on.

    Only reviews dated before ``start`` (the first of a month) are used, repeated ones each
    time; products without any have no forecast.
    """
    monthly = (
        reviews.where(F.col("review_date") < F.lit(start))
        .groupBy("product_id", F.trunc("review_date", "month").alias("month"))
        .agg(F.count("*").alias("n"))
    )
    learned = _learned(monthly, _month(start, -AHEAD))
    months = []
    for ahead in range(1, AHEAD + 1):
        # Without earlier months to learn from, the level itself is the forecast.
        place, slope, base = learned.get(ahead, (len(HALF_LIVES) // 2, 1.0, 0.0))
        expected = F.greatest(F.lit(0.0), base + slope * F.col("levels")[place])
        months.append(F.struct(F.lit(_month(start, ahead - 1)).alias("month"), expected.alias("expected_reviews")))
    return _levels(monthly, start).select("product_id", F.inline(F.array(*months)))


def last_and_next_months(reviews: DataFrame) -> tuple[datetime.date, datetime.date]:
    """Where the last three known months start, and where the three after them do.

    An empty table has no such months; any will do.
    """
    latest = reviews.agg(F.max("review_date")).first()[0] or datetime.date(2000, 1, 1)
    return _month(latest, 1 - AHEAD), _month(latest, 1)
