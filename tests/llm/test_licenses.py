"""License detections on made-up notices, and phrase places against plain counting."""

from __future__ import annotations

import random
import re

import pytest
from odd_texts import ODD_TEXTS, odd_docs

from plaudit.llm.licenses import PHRASES, Detection, Rule, rules_by_keyword, scan_licenses, without_contained


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        ("Licensed under the Apache License, Version 2.0.", "apache-2.0", 0.9),
        ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc", 0.9),
        ("Released under the MIT License.", "mit", 0.9),
        ("This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0", 0.9),
        ("GNU Lesser General Public License v2.1", "gpl,lgpl-2.1", 0.6),
        ("/* SPDX-License-Identifier: BSD-3-Clause */", "bsd-3-clause", 0.9),
        ("Copyright (c) 2019 A. Person. All Rights Reserved", "copyright,reserved", 0.6),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit", 1.0),
        ("Tous droits réservés", "reserved", 0.6),
        ("In summit licenses are discussed; apaches licensed nobody. CC byte", "", 0.0),
        ("", "", 0.0),
    ],
)
def test_notices(spark, text, labels, score):
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.score) == (labels, score)


def test_there_are_hundreds_of_rules_and_each_keyword_opens_its_own():
    rules = rules_by_keyword()
    assert sum(len(own) for _, own in rules) > 250
    assert len({keyword.pattern for keyword, _ in rules}) == len(rules)


def test_containment_equals_comparing_all_pairs():
    draw = random.Random(3)
    rules = [Rule(i, i % 4, f"rule {i}", re.compile(b"")) for i in range(12)]
    for _ in range(400):
        found = []
        for _ in range(draw.randint(0, 15)):
            start = draw.randint(1, 20)
            found.append(Detection(start, start + draw.randint(1, 9), draw.choice(rules)))

        def beats(a: Detection, b: Detection) -> bool:
            inside = a.start <= b.start and b.end <= a.end and a.rule.level >= b.rule.level
            same = a[:2] == b[:2] and a.rule.level == b.rule.level
            return inside and (not same or a.rule.order < b.rule.order)

        expected = {each for each in found if not any(beats(other, each) for other in found)}
        assert set(without_contained(found)) == expected


def test_phrases_are_counted_wherever_their_words_stand(spark, odd_docs):
    draw = random.Random(4)
    pieces = ["CC-BY", "cc", "by", "General\nPublic License", "general", "all rights reserved", "all", "ALL_RIGHTS", "é", "x1", "reserved"]
    texts = [draw.choice([" ", ". ", "--"]).join(draw.choices(pieces, k=draw.randint(0, 40))) for _ in range(300)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, labels string")
    found = scan_licenses(docs).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].lower())
        places = [
            (i, label)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        base = ",".join(sorted({label for _, label in places}))
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), base)
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert set(filter(None, base.split(","))) <= set(row.labels.split(","))
    assert scan_licenses(docs.where("false")).count() == 0
    odd = scan_licenses(odd_docs).collect()
    assert len(odd) == len(ODD_TEXTS) + 1 and not any(row.labels for row in odd)
