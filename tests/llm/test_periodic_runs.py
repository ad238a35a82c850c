"""Periodic runs against a search of all starts and periods."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from odd_texts import ODD_TEXTS, odd_docs

from plaudit.llm.periodic_runs import find_periodic_runs, runs_of_texts, summarize_runs, without_repeats


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, shortest periods first."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                runs.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((*place, period) for place, period in runs.items())


def made_up_text(draw: random.Random) -> list[bytes]:
    """Random words with planted repeats of stretches, some of them interrupted."""
    letters = [letter.encode() for letter in "abcdefgh"[: draw.randint(1, 8)]]
    words = []
    while len(words) < draw.randint(0, 150):
        part = draw.choices(letters, k=draw.randint(1, 9))
        words += part * draw.choice([1, 1, 3, 4, 5, 9])
        if draw.random() < 0.3:
            words.append(draw.choice(letters) + b"x")
        if draw.random() < 0.3:
            words += part[: draw.randint(0, len(part))]
    return words


def test_runs_equal_a_search_of_all_periods():
    draw = random.Random(12)
    texts = [made_up_text(draw) for _ in range(1500)]
    assert runs_of_texts(texts) == [all_runs(words) for words in texts]
    assert sum(map(len, runs_of_texts(texts))) > 1500
    assert runs_of_texts([]) == [] and runs_of_texts([[], []]) == [[], []]


def test_long_repeating_texts():
    draw = random.Random(13)
    part = [str(draw.randrange(50)).encode() for _ in range(40_000)]
    assert runs_of_texts([part * 5, [b"a"] * 200_000]) == [[(0, 200_000, 40_000)], [(0, 200_000, 1)]]


def test_summary_of_documents(spark, odd_docs):
    text = "so a b a b a b a b c c c c c c c end"  # both repeat: 4 times "a b", 7 times "c"
    rows = [(1, text, 0), (2, "x y z", 0), (2, "x y z", 0), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    found = {row.doc_id: row for row in summarize_runs(docs).collect()}
    assert summarize_runs(docs).count() == 4
    assert tuple(found[1])[1:6] == (2, 9, 7, 1, 7000)
    assert found[1].runs_sha256 == hashlib.sha256(b"1,8,2\n9,7,1\n").hexdigest()
    assert found[1].collapsed_sha256 == hashlib.sha256(b"so a b c end").hexdigest()
    assert tuple(found[3])[1:6] == (0, None, None, None, None)
    assert found[3].runs_sha256 == found[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert summarize_runs(docs.where("false")).count() == 0
    odd = find_periodic_runs(odd_docs).collect()
    assert len(odd) == len(ODD_TEXTS) + 1
    assert [row.text for row in odd if row.runs] == ["word"]


def test_most_repeated_run_compares_exact_ratios(spark):
    draw = random.Random(14)
    texts = [b" ".join(made_up_text(draw)).decode() for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in summarize_runs(docs).collect():
        words = texts[row.doc_id].encode().split()
        runs = all_runs(words)
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == best and row.n_runs == len(runs)
        kept = b" ".join(without_repeats(words, runs))
        assert row.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
