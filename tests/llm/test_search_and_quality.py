"""Exact top-k search against all scores, and quality rules against plain counting."""

from __future__ import annotations

import math
import random

import pytest
from odd_texts import ODD_TEXTS, odd_docs
from pyspark.sql import functions as F

from plaudit.llm import quality
from plaudit.llm import top_inner_products as search
from plaudit.llm.quality import judge_quality, repeated_words


@pytest.mark.parametrize("block", [4096, 7])
def test_top_k_equals_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(search, "VECTOR_BLOCK", block)
    monkeypatch.setattr(search, "QUERY_BLOCK", 5)
    monkeypatch.setattr(search, "FAN_IN", 3)
    draw = random.Random(9)
    rows = [(i, [draw.choice([-0.5, 0.25, 0.1]) for _ in range(3)], "x") for i in range(150)]
    rows += [(150, None, "x"), (160, [0.1, None, 0.2], "x"), (170, [math.nan, 1.0, 1.0], "x")]
    rows += [(180, [math.inf, 1.0, 1.0], "x"), (190, [], "x"), (200, [0.3, 0.3], "x"), (None, [1.0] * 3, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = search.top_inner_products(vectors, F.col("vec_id") % 10 == 0, k=4).collect()
    usable = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in vectors.where("vec_id < 150").collect()}
    expected = set()
    for query in range(0, 150, 10):
        scores = [(-sum(map(int.__mul__, usable[query], v)), i) for i, v in usable.items() if i != query]
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:4], 1)}
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert search.top_inner_products(vectors.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_scores_of_large_components_are_exact(spark):
    vectors = [(0, [3e9, 1.0, 1.0]), (1, [3e9, 2.0, 1.0]), (2, [3e9, 1.0, 2.0]), (3, [-1e300, 0.0, 0.0]), (4, [1.0, 1.0, 3.0])]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = search.top_inner_products(rows, F.col("vec_id") < 5, scale=1).collect()
    scores = {(row.query_id, row.vec_id): row.score for row in found}
    assert len(scores) == 20
    assert scores[0, 1] == 9 * 10**18 + 3 and scores[1, 2] == 9 * 10**18 + 4
    assert scores[0, 4] == 3 * 10**9 + 4 and scores[0, 3] == -(2**63) + 1


def test_repeated_words():
    assert repeated_words("a b c d a b c".split()) == 6
    assert repeated_words("a a a a".split()) == 4
    assert repeated_words(["a"]) == repeated_words([]) == 0


def test_quality_statistics_and_boilerplate(spark):
    draw = random.Random(8)

    def line(n: int) -> str:
        return " ".join("".join(draw.choices("abcdefgh", k=7)) for _ in range(n))

    notice = "\n".join(line(30) for _ in range(3))  # made up, repeated on many pages
    copied = line(120)
    rows = [(i, f"{notice}\n{line(60)}", "h", i) for i in range(40)]
    rows += [(100 + i, f"{notice.upper()}\n{line(5)}", "h", i) for i in range(5)]
    rows += [(200 + i, copied, "h", i) for i in range(60)]
    rows += [(300, f"{notice}\n{line(5)}", "other", 0), (400, "a b c " * 40, None, 0), (401, None, None, 0)]
    rows += [(402, "x\nx\n \n#1 $2", "h", 0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    found = {row.doc_id: row for row in judge_quality(docs).collect()}
    assert judge_quality(docs).count() == len(rows)
    assert all(found[i].kept for i in [*range(40), *range(200, 260), 300])
    assert not any(found[i].kept for i in [*range(100, 105), 400, 401, 402])
    assert [found[i].base_failed for i in (100, 400, 401, 402)] == [False, True, True, True]
    odd = found[402]
    assert (odd.n_words, odd.word_chars, odd.n_symbols, odd.n_dup_lines, odd.n_repeat_words) == (4, 6, 2, 1, 0)
    assert judge_quality(docs.where("false")).count() == 0


@pytest.mark.parametrize("listed", [quality.LISTED_LINES, 0])
def test_repeated_lines_count_over_different_documents(spark, monkeypatch, listed):
    monkeypatch.setattr(quality, "LISTED_LINES", listed)
    draw = random.Random(3)

    def line(n: int) -> str:
        return " ".join("".join(draw.choices("abcdefgh", k=7)) for _ in range(n))

    notice, story = line(100), [line(12) for _ in range(10)]  # made up
    rows = [(i, f"{notice}\n{line(20)}", "h") for i in range(30)]  # the notice is the longest line
    rows += [(100 + i, "\n".join([*story, f"copy {line(1)}"]), "h") for i in range(30)]
    own = line(60)
    rows += [(200, f"{own}\n\n{notice.upper()}", "h")]
    rows += [(1000 + i, line(55), "h") for i in range(3500)]  # the notice is on under 1 % of the pages
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row.doc_id: row for row in judge_quality(docs).collect()}
    assert not any(found[i].kept for i in range(30))
    assert all(found[i].kept and found[i].text == rows[i - 70][1] for i in range(100, 130))
    assert found[200].kept and found[200].text == f"{own}\n"


def test_quality_of_odd_texts(odd_docs):
    rows = judge_quality(odd_docs, host_col="lang").collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and not any(row.kept for row in rows)
