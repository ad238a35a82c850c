"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "ten"], "bb": ["sch", "ge", "wun", "ei", "pfl"]}


def text(draw: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(2, 6))) for _ in range(n))


def test_repeated_lines_leave_the_corpus(spark, tmp_path):
    draw = random.Random(2)
    notice = text(draw, "aa", 12)  # made up, on every page
    rows = [(i, f"{notice}\n{text(draw, 'aa', 60)}", "aa", "s", 0) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = dict(corpus_pipeline.STAGES)["quality"](spark, docs, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in found} == {row[0]: row[1].split("\n")[1] for row in rows}
    assert all(row.n_chars == len(row.text) for row in found)


def test_stages(spark, tmp_path):
    draw = random.Random(12)
    rows = [(i, text(draw, ["aa", "bb"][i % 2], 90), ["aa", "bb"][i % 2], "s", i) for i in range(40)]
    rows += [(100 + i, rows[i][1] + " more", None, "t", 0) for i in range(5)]  # near copies
    rows += [(200, "1234 5678 " * 60, "aa", "s", 0), (201, "too short", "aa", "s", 0), (202, None, None, None, None)]
    mail = rows[7][1] + " write jo.do@mail.example"
    rows[7] = (7, mail, "bb", "s", 7)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        path = str(tmp_path / name)
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {row.doc_id: row for row in docs.collect()}
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    good = set(range(40))
    assert set(kept["language"]) == good | {100, 101, 102, 103, 104, 201}
    assert kept["language"][101].lang == "bb"
    assert set(kept["quality"]) == good | {100, 101, 102, 103, 104}
    assert set(kept["near duplicates"]) == set(kept["personal data"]) == set(kept["packing"]) == good
    hidden = kept["personal data"][7].text
    assert len(hidden) == len(mail) and "jo.do" not in hidden and hidden.endswith("@mail.example")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
