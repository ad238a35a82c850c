"""Estimates, samples and graph scores checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir, duck_for
from plaudit.jobs import JOBS
from plaudit.plans import sql as reference_sql

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def duck():
    return duck_for(data_dir(FOLDER))


def test_distinct_customer_estimates(spark, duck):
    got = {r.product_id: r.est_customers for r in JOBS["approx_distinct_customers_by_product"](spark, data_dir(FOLDER)).collect()}
    exact = dict(duck.execute(
        "SELECT product_id, count(DISTINCT customer_id) FROM product_reviews GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    errors = {p: abs(got[p] - exact[p]) / exact[p] for p in exact}
    assert max(errors.values()) <= 0.15
    assert sum(e <= 0.05 for e in errors.values()) >= 0.95 * len(errors)
    assert all(errors[p] <= 0.05 for p in exact if exact[p] <= 100)


def _rank_ok(values, q, v, slack=0.01):
    values = sorted(values)
    below = sum(x < v for x in values) / len(values)
    at_or_below = sum(x <= v for x in values) / len(values)
    return below <= q + slack and at_or_below >= q - slack and v in values


def test_vote_quantiles(spark, duck):
    got = JOBS["approx_vote_quantiles_by_category"](spark, data_dir(FOLDER)).collect()
    votes = duck.execute(
        "SELECT product_category, total_votes FROM product_reviews "
        "WHERE product_category IS NOT NULL AND total_votes IS NOT NULL").fetchall()
    by_cat: dict[str, list[int]] = {}
    for c, v in votes:
        by_cat.setdefault(c, []).append(v)
    assert {r.product_category for r in got} == set(by_cat)
    for r in got:
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(by_cat[r.product_category], q, v)


def test_column_quantiles(spark, duck):
    got = JOBS["approx_column_quantiles"](spark, data_dir(FOLDER)).collect()
    sql = reference_sql.load("column_min_max").split("SELECT CAST(column_index")[0]
    nums = duck.execute(sql + " SELECT column_index, v FROM nums WHERE isfinite(v)").fetchall()
    by_col: dict[int, list[float]] = {}
    for c, v in nums:
        by_col.setdefault(c, []).append(v)
    assert {r.column_index for r in got} == set(by_col)
    for r in got:
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(by_col[r.column_index], q, v)


def test_stratified_sample(spark, duck):
    got = JOBS["stratified_review_sample"](spark, data_dir(FOLDER)).collect()
    rows = duck.execute(
        "SELECT review_id, star_rating, product_id, review_body FROM product_reviews").fetchall()
    available = Counter(rows)
    taken = Counter(tuple(r) for r in got)
    assert all(taken[k] <= available[k] for k in taken)

    def stratum(rating):
        return rating if rating in (1, 2, 3, 4, 5) else 0

    sizes = Counter(stratum(r[1]) for r in rows)
    picked = Counter(stratum(r.star_rating) for r in got)
    f = 0.05
    for s, n in sizes.items():
        bound = 4 * math.sqrt(f * n * (1 - f)) + 1
        assert abs(picked[s] - f * n) <= bound


def _edges(folder):
    df = pd.read_parquet(f"{data_dir(folder)}/product_reviews.parquet", columns=["customer_id", "product_id"])
    return df.dropna().drop_duplicates()


def test_components_match_union_find(spark):
    got = {r.product_id: r for r in JOBS["customer_product_components"](spark, data_dir(FOLDER)).collect()}
    edges = _edges(FOLDER)
    parent: dict = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for c, p in zip(edges.customer_id, edges.product_id):
        ra, rb = find(("c", c)), find(("p", p))
        if ra != rb:
            parent[ra] = rb
    members: dict = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    for group in members.values():
        products = sorted((n[1] for n in group if n[0] == "p"), key=lambda s: s.encode())
        customers = [n for n in group if n[0] == "c"]
        for p in products:
            row = got[p]
            assert row.component_id == products[0]
            assert row.component_products == len(products)
            assert row.component_customers == len(customers)
    assert len(got) == edges.product_id.nunique()


def test_pagerank_matches_dense_power_iteration(spark):
    got = {r.product_id: r.rank_score for r in JOBS["product_co_review_rank"](spark, data_dir(FOLDER)).collect()}
    edges = _edges(FOLDER)
    products = sorted(edges.product_id.unique())
    customers = sorted(edges.customer_id.unique())
    pi = {p: i for i, p in enumerate(products)}
    ci = {c: i for i, c in enumerate(customers)}
    a = np.zeros((len(customers), len(products)))
    for c, p in zip(edges.customer_id, edges.product_id):
        a[ci[c], pi[p]] = 1.0
    w = a.T @ a
    np.fill_diagonal(w, 0.0)
    deg = w.sum(axis=1)
    n, d = len(products), 0.85
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        x = np.divide(r, deg, out=np.zeros(n), where=deg > 0)
        nxt = (1 - d) / n + d * (w.T @ x + r[deg == 0].sum() / n)
        done = np.abs(nxt - r).sum() < 1e-16
        r = nxt
        if done:
            break
    assert set(got) == set(products)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[p] - r[pi[p]]) / r[pi[p]] for p in products) < 1e-4


def test_pagerank_of_a_long_chain_takes_few_rounds(spark, monkeypatch):
    """Products in a row, each sharing one reviewer with the next; the last has a reviewer of its own."""
    from plaudit.operators import graph

    stored = []
    store = graph.store_rows
    monkeypatch.setattr(graph, "store_rows", lambda df, name: stored.append(name) or store(df, name))
    n = 40
    rows = [(c, f"p{c + i}") for c in range(n - 1) for i in (0, 1)] + [(n, f"p{n}")]
    found = {row.product_id: row.rank_score for row in graph.co_review_pagerank(spark.createDataFrame(rows, "customer_id long, product_id string")).collect()}

    links = np.diag(np.ones(n - 1), 1) + np.diag(np.ones(n - 1), -1)
    u = np.append(np.linalg.solve(np.eye(n) - 0.85 * links / links.sum(axis=0), np.ones(n)), 1.0)
    assert np.allclose([found[f"p{i}"] for i in range(n + 1)], u / u.sum(), rtol=1e-5)
    assert len(stored) < 35
