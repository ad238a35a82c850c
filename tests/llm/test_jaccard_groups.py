"""Similarity groups against all pairs of brute-force sets, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from odd_texts import ODD_TEXTS, odd_docs
from stored import stored_bytes

from plaudit.llm.jaccard_groups import index_entries, similar_groups
from plaudit.operators.graph import connected_components


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def smallest_reachable(n: int, links) -> list[int]:
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def made_up_texts(draw: random.Random) -> list[str | None]:
    """Groups of edited copies around a few texts, some with common lines, and short ones."""
    words = [f"w{i}" for i in range(3000)]
    notice = " ".join(draw.choices(words, k=30))
    texts: list[str | None] = list(ODD_TEXTS)
    for group in range(6):
        base = draw.choices(words, k=draw.choice([12, 60, 120]))
        for _ in range([40, 12, 5, 3, 2, 60][group]):
            own = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 4, 8])):
                own[draw.randrange(len(own))] = draw.choice(words)
            texts.append(" ".join(own).upper() if draw.random() < 0.1 else " ".join(own))
    texts += [notice + " " + " ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(60)]
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    texts = made_up_texts(random.Random(size))
    sets = [shingles(text, size) for text in texts]
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    expected = smallest_reachable(len(texts), links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    found = {row.doc_id: row for row in similar_groups(docs, size, percent).collect()}
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert [found[i].n_shingles for i in range(len(texts))] == [len(own) for own in sets]
    assert len(set(expected)) < len(texts) - 50


def test_texts_that_share_only_a_passage_rarely_meet():
    draw = np.random.default_rng(1)
    passage, *own = (draw.integers(1 << 63, size=n, dtype=np.uint64) for n in (60, *[240] * 200))
    entries = np.concatenate([np.unique(index_entries(np.union1d(passage, o), 90)) for o in own])
    met = np.unique(entries, return_counts=True)[1]
    assert (met * (met - 1) // 2).sum() < 200 * 199 // 2 / 20


def test_components_of_long_chains(spark):
    draw = random.Random(1)
    names = list(range(200))
    draw.shuffle(names)
    links = [(names[i], names[i + 1]) for i in range(199) if i % 50 != 49]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    label = smallest_reachable(200, links)
    assert {row.node: row.component for row in found.collect()} == dict(enumerate(label))


def test_empty_and_repeated_rows(spark, odd_docs):
    assert similar_groups(odd_docs.where("false")).count() == 0
    assert similar_groups(odd_docs).count() == len(ODD_TEXTS) + 1


def test_index_entries_are_stored_once(spark):
    draw = random.Random(2)
    texts = [" ".join(f"w{draw.randrange(9999)}" for _ in range(400)) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found, stored = stored_bytes(spark, lambda: similar_groups(docs).count())
    entries = sum(8 * len(index_entries(np.arange(396, dtype=np.uint64), 80)) + 8 * (64 + 16) for _ in texts)
    assert found == 500
    assert stored < 1.5 * entries
