"""Language identification and toxicity scores on small labelled texts (made up)."""

from __future__ import annotations

import random

import pytest
from odd_texts import ODD_TEXTS, odd_docs
from pyspark.sql import functions as F

from plaudit.llm import language
from plaudit.llm.language import LanguageModel, identify_languages, phrases, suffix_automaton
from plaudit.llm.toxicity import CompressionDistance, dictionary, score_toxicity

#: Syllables of two invented languages and two invented insults.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "ten"], "bb": ["sch", "ge", "wun", "ei", "pfl"]}
INSULTS = ["grobbelux", "zwackfid"]


def sentence(draw: random.Random, lang: str, n: int = 60) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(n))


def test_automaton_accepts_exactly_the_substrings():
    text = "abcbcabcaab"
    root = suffix_automaton(text)
    draw = random.Random(1)
    for _ in range(500):
        probe = "".join(draw.choices("abc", k=draw.randint(1, 6)))
        state = root
        for char in probe:
            state = state.get(char) if state is not None else None
        assert (state is not None) == (probe in text)
    assert phrases(root, "abcbca" + "xx" + "aab") == 4
    assert phrases(root, "") == 0


def test_language_of_held_out_documents(spark, odd_docs):
    draw = random.Random(4)
    rows = [(i, sentence(draw, lang), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs).collect()
    assert {row.held_out for row in found} == {True, False}
    assert all(row.lang_pred == rows[row.doc_id][2] and 0.5 < row.score <= 1 for row in found)
    odd = identify_languages(odd_docs).collect()
    assert len(odd) == len(ODD_TEXTS) + 1
    for row in odd:
        letters = any(char.isalpha() for char in ODD_TEXTS[row.doc_id] or "")
        assert row.lang_pred == ("x" if letters else "und")
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert {row.lang_pred for row in identify_languages(unlabelled).collect()} == {"und"}
    assert identify_languages(odd_docs.where("false")).count() == 0


def test_a_word_is_parsed_once_however_it_is_written(monkeypatch):
    model = LanguageModel({lang: [sentence(random.Random(i), lang) for i in range(8)] for lang in SYLLABLES})
    parsed = []
    monkeypatch.setattr(language, "phrases", lambda root, word: parsed.append(word) or phrases(root, word))
    spellings = model.predict('Karulo karulo, "KARULO" (karulo) karulo\u00a0karulo2karulo')
    assert parsed == [" karulo "] * len(SYLLABLES)
    assert spellings == model.predict("karulo " * 7)
    assert model.predict(None) == model.predict(" \u00bd 12_3 ") == ("und", 0.0)


def test_savings_of_known_fragments():
    common = [f" {word} " for word in sentence(random.Random(2), "aa", 300).split()]
    distance = CompressionDistance(dictionary([f" {INSULTS[0]} "], 500), dictionary(common, 4000))
    assert distance.evidence(f"lo {INSULTS[0]} mi") >= 4
    assert distance.evidence("lo karulo mi") <= 2
    assert distance.evidence("") == distance.evidence(None) == 0


def test_long_clean_texts_may_hold_more_savings():
    draw = random.Random(5)
    common = [f" {word} " for word in sentence(draw, "aa", 300).split()]
    contents = dictionary([f" {INSULTS[0]} "], 500), dictionary(common, 4000)
    clean = [sentence(draw, "aa", 500) + f" {INSULTS[0]}" * (i % 8 == 0) for i in range(80)]
    plain = CompressionDistance(*contents)
    distance = CompressionDistance(*contents, map(plain.profile, clean))
    short = distance.evidence(f"lo {INSULTS[0]} mi {INSULTS[0]}")
    assert distance.evidence(" ".join(clean)) < 1 < 5 < short
    assert distance.evidence(" ".join(clean[:8]) + f" {INSULTS[0]}" * 20) > 5


@pytest.mark.parametrize("with_toxic", [True, False])
def test_toxicity(spark, with_toxic):
    draw = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        toxic = int(with_toxic and i % 4 == 0)
        words = sentence(draw, "aa").split()
        for insult in INSULTS * toxic:
            words.insert(draw.randrange(len(words)), insult)
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, toxic, None))
    rows += [(1000, None, "clash"), (1001, "", "clash"), (1001, "", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    found = score_toxicity(docs, marks).collect()
    assert len(found) == len(rows)
    wrong = [row for row in found if row.predicted != (labels[row.doc_id][1] if row.doc_id < 400 else 0)]
    assert len(wrong) <= 4
    assert all(0 <= row.score <= 1 and (row.score >= 0.5) == bool(row.predicted) for row in found)
    assert score_toxicity(docs.where("false"), marks).count() == 0
