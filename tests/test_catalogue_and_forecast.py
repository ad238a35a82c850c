"""The product catalogue and the review forecast on small made-up reviews."""

from __future__ import annotations

import datetime

from plaudit.operators.catalogue import conflicting_values, described_values, product_catalogue
from plaudit.operators.forecast import forecast_reviews, last_and_next_months

LINES = (
    "product_id string, product_title string, product_parent long, product_category string, "
    "review_id string, review_date date, file_name string, line_no long"
)


def test_most_frequent_and_then_latest_values_describe_a_product(spark):
    day = datetime.date(2015, 1, 1)
    rows = [
        ("P", "Pan", 7, "Kitchen", "r1", day, "a", 2),
        ("P", "Pan", 8, None, "r1", None, "a", 3),
        ("P", "pan", 8, "Home", "r2", day.replace(month=3), "b", 2),
        ("P", None, 7, "Kitchen ", None, day, "a", 10),
        ("Q", None, None, None, None, None, "a", 4),
        (None, "Lost", 1, "Toys", "r3", day, "a", 5),
    ]
    reviews = spark.createDataFrame(rows, LINES)
    values = described_values(reviews)
    got = {r.product_id: tuple(r)[1:] for r in product_catalogue(reviews, values).collect()}
    # Both parents are on two lines, and 8 is on the latest one; so is 'Home' of three categories.
    assert got == {"P": ("Pan", 8, "Home", 2, day, day.replace(month=3)), "Q": (None, None, None, 0, None, None)}
    assert sorted(map(tuple, conflicting_values(values).collect())) == [
        ("P", "product_category", "Home", 1),
        ("P", "product_category", "Kitchen", 1),
        ("P", "product_category", "Kitchen ", 1),
        ("P", "product_parent", "7", 2),
        ("P", "product_parent", "8", 2),
        ("P", "product_title", "Pan", 2),
        ("P", "product_title", "pan", 1),
    ]


def _steady(months: int) -> list[tuple[str, datetime.date]]:
    """Product A gets six reviews a month, B two, and C one in the first month only."""
    dates = [datetime.date(2014 + m // 12, m % 12 + 1, 5) for m in range(months)]
    return [("C", dates[0])] + [(p, d) for d in dates for p, n in (("A", 6), ("B", 2)) for _ in range(n)]


def test_steady_products_are_forecast_and_later_reviews_are_not_looked_at(spark):
    schema = "product_id string, review_date date"
    rows = [*_steady(24), ("A", None)]
    start = datetime.date(2015, 10, 1)
    reviews = spark.createDataFrame(rows, schema)
    assert last_and_next_months(reviews) == (start, datetime.date(2016, 1, 1))
    got = {(r.product_id, r.month): r.expected_reviews for r in forecast_reviews(reviews, start).collect()}
    assert len(got) == 9
    for (product, month), expected in got.items():
        assert start <= month and month.day == 1
        assert abs(expected - {"A": 6, "B": 2, "C": 0}[product]) < 0.2
    before = spark.createDataFrame([r for r in rows if r[1] and r[1] < start], schema)
    same = {(r.product_id, r.month): r.expected_reviews for r in forecast_reviews(before, start).collect()}
    assert same.keys() == got.keys() and all(abs(same[k] - got[k]) < 1e-9 for k in got)


def test_forecast_of_few_or_no_reviews(spark):
    schema = "product_id string, review_date date"
    start = datetime.date(2015, 10, 1)
    one = spark.createDataFrame([("A", datetime.date(2015, 9, 3))], schema)
    assert all(0 <= r.expected_reviews <= 1 for r in forecast_reviews(one, start).collect())
    empty = spark.createDataFrame([], schema)
    assert forecast_reviews(empty, last_and_next_months(empty)[0]).count() == 0
