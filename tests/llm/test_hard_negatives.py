"""Hard negatives against all scores, and the order and bounds that they rest on."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plaudit.llm import hard_negatives as mining
from plaudit.llm.hilbert import hilbert_places


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (5, 2), (4, 1)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    places = hilbert_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_bounds_hold_for_every_row_of_a_zone():
    draw = np.random.default_rng(1)
    anchors, rows = draw.integers(-9, 9, (20, 4)).astype(float), draw.integers(-9, 9, (30, 4)).astype(float)
    least, most = mining.score_bounds(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = anchors @ rows.T
    assert (least <= scores).all() and (scores <= most).all()


def expected_negatives(rows: list[tuple], is_anchor, low: int = 50, high: int = 95) -> list[tuple]:
    """By comparing each anchor with every row."""
    usable = [
        (i, [math.floor(256 * x) for x in vector], label)
        for i, vector, label, *_ in rows
        if None not in (i, vector, label) and vector and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = []
    for anchor, own, label in {row[0]: row for row in usable if is_anchor(row[0])}.values():
        scored = sorted(
            (-sum(map(int.__mul__, own, vector)), i, other)
            for i, vector, other in usable
            if i != anchor and len(vector) == len(own)
        )
        for p, positive, _ in [row for row in scored if row[2] == label][:5]:
            fitting = [row for row in scored if row[2] != label and low * -p <= 100 * -row[0] <= high * -p][:3]
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fitting, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [2048, 9])
def test_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    monkeypatch.setattr(mining, "GROUP_ANCHORS", 5)
    monkeypatch.setattr(mining, "ZONES", 4)
    monkeypatch.setattr(mining, "GROUPS_HELD", 2)
    draw = random.Random(9)
    rows = [(i, [draw.choice([-0.5, 0.25, 0.1, 0.7]) for _ in range(4)], draw.randrange(4), "x") for i in range(240)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5], i % 2, "x") for i in range(240, 320)]
    rows += [(400, None, 1, "x"), (410, [0.1, None, 0.2, 0.3], 1, "x"), (420, [math.nan, 1.0, 1.0, 1.0], 1, "x")]
    rows += [(430, [math.inf, 1.0, 1.0, 1.0], 1, "x"), (440, [], 1, "x"), (450, [0.3, 0.3], 1, "x"), (451, [0.3, 0.3], 1, "x")]
    rows += [(452, [0.2, 0.2], 2, "x"), (None, [1.0] * 4, 1, "x"), (460, [1.0] * 4, None, "x"), (470, [0.3] * 4, 77, "x")]
    rows += [(480, [1e30, 1.0, 1.0, 1.0], 0, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank string")
    small = vectors.where("vec_id < 480")
    found = mining.mine_hard_negatives(small, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == expected_negatives(rows[:-1], lambda i: i % 10 == 0) != []
    if block > 9:
        assert mining.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).count() > 0
        assert mining.mine_hard_negatives(vectors.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_repeated_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [0.9, 0.0], 1), (2, [0.7, 0.0], 2), (2, [0.7, 0.0], 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = mining.mine_hard_negatives(vectors, F.col("vec_id") == 0).select("positive_id", "rank", "negative_id").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (1, 2, 2)]
