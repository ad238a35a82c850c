"""What buyers say about products, against plain searches over small made-up tables."""

from __future__ import annotations

import datetime
import math
import random
from itertools import product

import pytest

from plaudit.operators.bursts import word_bursts
from plaudit.operators.history import rating_before_review, reviewer_retention
from plaudit.operators.insights import (
    praise_and_complaint_words,
    rating_turning_points,
    representative_reviews,
)
from plaudit.operators.products import product_word_histogram
from plaudit.operators.title_matches import title_matches
from plaudit.plans.rating_words import argmax_word_by_rating_job


@pytest.fixture(scope="module")
def stop_words(spark):
    return spark.createDataFrame([("the",), ("the",), ("a",)], "word string")


def date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def test_histogram_counts_repeated_words_and_skips_products_without_any(spark):
    rows = [
        ("Solar Lamp", "Bright", "very bright light, light light"),
        ("Solar Lamp", None, "bright light solar"),
        ("Tin Cup", "ok", "a cup"),
    ]
    reviews = spark.createDataFrame(rows, "product_title string, review_headline string, review_body string")
    found = {r.product_title: r.histogram for r in product_word_histogram(reviews).collect()}
    assert found == {"Solar Lamp": {"bright": 3, "light": 3, "light,": 1}}


def test_top_words_from_a_folder_of_saved_counts(spark, scratch_dir):
    for name, text in (("part-0", "5great\t7\n5good\t9\n4fine\t2\n\n"), ("part-1", "5great\t8\n4bad\tx\n9odd\t5\n3\t4\n")):
        with open(f"{scratch_dir}/{name}", "w") as file:
            file.write(text)
    found = argmax_word_by_rating_job(spark, "unused", counts_dir=scratch_dir).collect()
    assert sorted(tuple(r) for r in found) == [(4, "fine", 2), (5, "good", 9)]


def test_representative_reviews_match_a_plain_greedy_choice(spark, stop_words):
    draw = random.Random(1)
    rows = []
    for i in range(90):
        words = draw.sample("abcdefghijklmnop", draw.randint(1, 5)) + ["the"]
        rows.append((f"p{draw.randrange(3)}", f"R{i % 70:02d}", " ".join(words)))
    rows += [("p9", "R1", None), ("p9", "R2", ""), ("p8", "R3", "x y"), ("p8", "R3", "x z")]
    expected = set()
    for name in {p for p, _, _ in rows}:
        texts = {(i, body): set(body.split()) - {"the", "a"} for p, i, body in rows if p == name and body is not None}
        covered = set()
        for rank in (1, 2, 3):
            gains = []
            for key, words in texts.items():
                common = sum(sum(w in other for other in texts.values()) for w in words - covered)
                gains.append((-(10 * common - len(texts) * len(words)), key))
            if not gains or min(gains)[0] >= 0:
                break
            gain, key = min(gains)
            covered |= texts[key]
            expected.add((name, rank, *key, -gain))
    reviews = spark.createDataFrame(rows + rows[:10], "product_id string, review_id string, review_body string")
    assert {tuple(r) for r in representative_reviews(reviews, stop_words).collect()} == expected
    assert ("p8", 1, "R3", "x y", 26) in expected and len(expected) > 8


def test_word_bursts_match_all_assignments(spark, stop_words):
    draw = random.Random(2)
    months = [datetime.date(2013 + m // 12, m % 12 + 1, 1) for m in range(0, 24, 3)]
    rows = []
    for i, month in enumerate(months):
        for _ in range(40):
            words = ["the", "fine"] + (["recall"] if draw.random() < (0.7 if i in (3, 4) else 0.06) else [])
            words += ["gift"] if draw.random() < (0.8 if i in (0, 7) else 0.1) else []
            rows.append((month.replace(day=draw.randint(1, 28)), " ".join(words)))
    rows += [(months[0], None), (None, "recall recall")]
    dated = [(d.replace(day=1), set((body or "").split())) for d, body in rows if d]
    expected = {}
    for word in ("recall", "gift"):
        d = [sum(m == month for m, _ in dated) for month in months]
        r = [sum(m == month and word in words for m, words in dated) for month in months]
        p = sum(r) / sum(d)
        calm, high = ([-x * math.log(q) - (n - x) * math.log(1 - q) for x, n in zip(r, d)] for q in (p, 2 * p))

        def cost(states):
            starts = sum(s and not before for s, before in zip(states, (0, *states)))
            return sum(high[i] if s else calm[i] for i, s in enumerate(states)) + starts * math.log(len(months))

        best = min(product((0, 1), repeat=len(months)), key=cost)
        for i, state in enumerate(best):
            if state and not (i and best[i - 1]):
                end = i
                while end + 1 < len(best) and best[end + 1]:
                    end += 1
                gain = sum(calm[i : end + 1]) - sum(high[i : end + 1])
                expected[word, months[i], months[end], sum(r[i : end + 1])] = pytest.approx(gain)
    reviews = spark.createDataFrame(rows, "review_date date, review_body string")
    found = {tuple(r)[:4]: r.strength for r in word_bursts(reviews, stop_words).collect()}
    assert found == expected and len(expected) == 3
    assert word_bursts(reviews.limit(0), stop_words).count() == 0


def test_titles_match_within_two_edits_and_with_equal_digits(spark):
    titles = [
        "Harbour Night Puzzle Part 1", "Harbour Night Puzzle Part 2", "Harbor Night Puzle Part 1", "harbour night puzzle part 1",
        "Harbour Night Puzzle Part 1 ", "aaaaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaabaaaaaaaaaaaa", "Short", "short", "shore", None,
    ]
    rows = [(title,) for i, title in enumerate(titles) for _ in range(i % 3 + 1)]
    found = {tuple(r) for r in title_matches(spark.createDataFrame(rows, "product_title string")).collect()}
    assert found == {
        ("Harbor Night Puzle Part 1", "Harbour Night Puzzle Part 1", 2, 3, 1),
        ("Harbor Night Puzle Part 1", "harbour night puzzle part 1", 2, 3, 1),
        ("Harbour Night Puzzle Part 1", "harbour night puzzle part 1", 0, 1, 1),
        ("Harbour Night Puzzle Part 1", "Harbour Night Puzzle Part 1 ", 1, 1, 2),
        ("Harbour Night Puzzle Part 1 ", "harbour night puzzle part 1", 1, 2, 1),
        ("aaaaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaabaaaaaaaaaaaa", 2, 3, 1),
        ("Short", "short", 0, 2, 3),
    }


def test_ratings_before_a_review_leave_out_its_own_day(spark):
    rows = [
        ("R1", "p", "2014-01-05", 5), ("R2", "p", "2014-01-05", 1), ("R3", "p", "2014-01-02", 2),
        ("R4", "p", "2014-02-01", None), ("R5", "p", "2014-01-20", 0), ("R6", "q", "2014-03-01", 3),
    ]
    rows = [(i, p, date(d), s) for i, p, d, s in rows] + [("R7", "p", None, 4)]
    reviews = spark.createDataFrame(rows, "review_id string, product_id string, review_date date, star_rating int")
    found = {r.review_id: (r.reviews_before, r.avg_before) for r in rating_before_review(reviews).collect()}
    assert found == {
        "R1": (1, 2.0), "R2": (1, 2.0), "R3": (0, None), "R4": (3, 8 / 3), "R5": (3, 8 / 3), "R6": (0, None),
    }


def test_retention_includes_years_without_reviews(spark):
    rows = [(1, "2010-05-01"), (1, "2012-01-01"), (2, "2010-01-01"), (2, "2010-02-01"), (3, "2012-07-01")]
    reviews = spark.createDataFrame([(c, date(d)) for c, d in rows] + [(4, None)], "customer_id long, review_date date")
    assert sorted(tuple(r) for r in reviewer_retention(reviews).collect()) == [
        (2010, 0, 2, 2, 1.0), (2010, 1, 2, 0, 0.0), (2010, 2, 2, 1, 0.5), (2012, 0, 1, 1, 1.0),
    ]


def test_praise_and_complaints_are_the_words_with_the_widest_gap(spark, stop_words):
    rows = [("p", 5, "the sturdy lamp"), ("p", 4, "sturdy"), ("p", 1, "the lamp broke"), ("p", 2, "broke, lamp"), ("p", 3, "broke")]
    reviews = spark.createDataFrame(rows + [("q", 5, "sturdy")], "product_id string, star_rating int, review_body string")
    found = praise_and_complaint_words(reviews, stop_words, min_each=2, k=1).collect()
    assert sorted(tuple(r) for r in found) == [("p", "complaint", 1, "broke", 0.0, 1.0), ("p", "praise", 1, "sturdy", 1.0, 0.0)]


def test_turning_point_is_the_day_that_splits_good_from_bad(spark):
    stars = [5, 5, 4, 5, 1, 2, 1, 1]
    rows = [("p", date(f"2014-01-{i + 1:02d}"), s) for i, s in enumerate(stars)] + [("q", date("2014-01-01"), 5)]
    reviews = spark.createDataFrame(rows, "product_id string, review_date date, star_rating int")
    (turn,) = rating_turning_points(reviews, min_reviews=8).collect()
    assert (turn.turn_date, turn.reviews_before, turn.reviews_since) == (date("2014-01-05"), 4, 4)
    assert (turn.avg_before, turn.avg_since) == (4.75, 1.25) and turn.strength == pytest.approx(3.5 * math.sqrt(2))
