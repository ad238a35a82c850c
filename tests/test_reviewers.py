"""Operators on reviewers, against plain searches over small made-up tables."""

from __future__ import annotations

import datetime
import random
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from plaudit.operators.bundles import product_bundles
from plaudit.operators.fair_ratings import fair_ratings
from plaudit.operators.history import category_paths
from plaudit.operators.recommendations import recommend_products
from plaudit.operators.rings import reviewer_rings

START = datetime.date(2012, 1, 1)


def day(n: int) -> datetime.date:
    return START + datetime.timedelta(days=n)


def test_fair_ratings_solve_both_rules(spark):
    draw = random.Random(1)
    rows = [(draw.randrange(12), f"p{draw.randrange(8)}", draw.randint(1, 5)) for _ in range(150)]
    rows += [(99, f"p{i}", 1) for i in range(8)] + [(5, "p1", 0), (5, "only-bad", None)] + rows[:5]
    reviews = spark.createDataFrame(rows, "customer_id long, product_id string, star_rating int")
    products, reviewers = (frame.collect() for frame in fair_ratings(reviews))
    good = {r.product_id: (r.fair_rating - 3) / 2 for r in products}
    trust = dict(reviewers)
    valid = [(c, p, (s - 3) / 2) for c, p, s in rows if s]
    assert set(good) == {p for _, p, _ in valid}
    for c, r in trust.items():
        off = [abs(w - good[p]) for c2, p, w in valid if c2 == c]
        assert r == pytest.approx(1 - sum(off) / len(off) / 2, abs=1e-6)
    for p, g in good.items():
        weighed = [w * trust[c] for c, p2, w in valid if p2 == p]
        assert g == pytest.approx(sum(weighed) / len(weighed), abs=1e-6)
    assert trust[99] == min(trust.values())
    assert sum(r.review_count for r in products) == len(valid)


def test_fair_ratings_of_an_empty_table(spark):
    reviews = spark.createDataFrame([], "customer_id long, product_id string, star_rating int")
    assert [frame.count() for frame in fair_ratings(reviews)] == [0, 0]


def test_recommendations_follow_the_tastes_of_similar_reviewers(spark):
    draw = random.Random(2)
    rows = []
    for customer in range(120):
        side = "ab"[customer % 2]
        rows += [(customer, f"{side}{i}") for i in draw.sample(range(20), 8)]
    rows.append((500, "a1"))
    reviews = spark.createDataFrame(rows + rows[:9], "customer_id long, product_id string")
    found = recommend_products(reviews, 5).collect()
    per = {}
    for r in sorted(found, key=lambda r: r.rank):
        per.setdefault(r.customer_id, []).append(r)
    assert len(per) == 121 and all([r.rank for r in best] == [1, 2, 3, 4, 5] for best in per.values())
    assert all(a.score >= b.score for best in per.values() for a, b in zip(best, best[1:]))
    assert not {(r.customer_id, r.product_id) for r in found} & set(rows)
    own_side = [r.product_id[0] == "ab"[r.customer_id % 2] for r in found if r.customer_id < 120]
    assert sum(own_side) / len(own_side) > 0.95


def test_recommendations_end_with_the_products(spark):
    reviews = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x"), (3, "z")], "customer_id long, product_id string")
    found = {(r.customer_id, r.product_id) for r in recommend_products(reviews).collect()}
    assert found == {(1, "z"), (2, "y"), (2, "z"), (3, "x"), (3, "y")}
    assert recommend_products(reviews.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [3, 4])
def test_bundles_match_a_search_of_all_sets(spark, seed):
    draw = random.Random(seed)
    own = {c: {p for p in range(7) if draw.random() < 0.25 + p / 12} for c in range(40)}
    own[100] = set(range(7))
    own[101] = {0, 1, 2}
    own = {c: items for c, items in own.items() if items}
    rows = [(c, f"p{p}") for c, items in own.items() for p in items]
    reviews = spark.createDataFrame(rows + rows[:20], "customer_id long, product_id string")
    counts = {
        frozenset(items): sum(set(items) <= mine for mine in own.values())
        for size in range(1, 8)
        for items in combinations(range(7), size)
    }
    expected = {}
    for items, n in counts.items():
        if len(items) > 1 and n >= 4 and not any(items < more and n == m for more, m in counts.items()):
            chance = 1.0
            for item in items:
                chance *= counts[frozenset([item])] / len(own)
            expected[tuple(f"p{p}" for p in sorted(items))] = (n, pytest.approx(n / len(own) / chance))
    found = product_bundles(reviews, 4).collect()
    assert {tuple(r.products): (r.reviewer_count, r.lift) for r in found} == expected
    assert len(found) == len(expected) > 10


def _rings(rows, min_products=3, max_days=30, min_links=2):
    """All pairs of customers, then peeling and spreading in memory."""
    visits = {}
    for customer, product, date in rows:
        visits.setdefault(customer, []).append((product, date))
    links = set()
    for a, b in combinations(sorted(visits), 2):
        shared = {p for p, d in visits[a] for q, e in visits[b] if p == q and abs((d - e).days) <= max_days}
        if len(shared) >= min_products:
            links |= {(a, b), (b, a)}
    while True:
        degree = {a: sum(x == a for x, _ in links) for a, _ in links}
        kept = {(a, b) for a, b in links if degree[a] >= min_links and degree[b] >= min_links}
        if kept == links:
            break
        links = kept
    ring = {a: a for a, _ in links}
    for _ in ring:
        for a, b in links:
            ring[a] = min(ring[a], ring[b])
    return {(a, ring[a], sum(r == ring[a] for r in ring.values()), degree[a]) for a in ring}


def test_rings_match_a_comparison_of_all_reviewers(spark):
    draw = random.Random(5)
    rows = [(draw.randrange(40), f"p{draw.randrange(12)}", day(draw.randrange(500))) for _ in range(500)]
    for first, members in ((1000, 4), (1100, 3)):
        for p in range(3):
            rows += [(first + i, f"r{first}{p}", day(100 * p + (0, 30, 15, 10)[i])) for i in range(members)]
    rows += [(1200, f"r1000{p}", day(100 * p + 31)) for p in range(3)]
    reviews = spark.createDataFrame(rows + rows[:30] + [(1, "p1", None)], "customer_id long, product_id string, review_date date")
    expected = _rings(rows)
    assert {tuple(r) for r in reviewer_rings(reviews).collect()} == expected
    assert {1000, 1100} <= {ring for _, ring, _, _ in expected} and len(expected) > 7
    assert reviewer_rings(reviews.limit(0)).count() == 0


def test_category_paths_match_a_search_of_all_orders(spark):
    draw = random.Random(6)
    rows = [(draw.randrange(30), draw.choice("ABCD"), day(draw.randrange(12))) for _ in range(150)]
    reviews = spark.createDataFrame(
        rows + rows[:9] + [(1, None, day(1)), (2, "A", None)], "customer_id long, product_category string, review_date date"
    )
    customers = {c for c, _, _ in rows}
    mine = {c: [(k, d) for c2, k, d in rows if c2 == c] for c in customers}

    def follows(visits, path):
        last = day(-1)
        for category in path:
            later = [d for k, d in visits if k == category and d > last]
            if not later:
                return False
            last = min(later)
        return True

    expected = {}
    for size in (2, 3, 4):
        for path in permutations("ABCD", size):
            n = sum(follows(visits, path) for visits in mine.values())
            having = sum(set(path) <= {k for k, _ in visits} for visits in mine.values())
            if n >= 6:
                expected[path] = (n, pytest.approx(n / having))
    found = category_paths(reviews, 0.2, 5).collect()
    assert 0.2 * len(customers) == 6.0
    assert {tuple(r.path): (r.reviewer_count, r.order_share) for r in found} == expected
    assert category_paths(reviews.where(F.lit(False))).count() == 0
