"""Texts that any corpus operator must cope with, as a list and as a table."""

from __future__ import annotations

import pytest

#: Texts with irregular white space, special strings, rare signs and long words (made up).
ODD_TEXTS = [
    None, "", " ", "a", " a", "a ", "  a   b ", "a\nb \n c\n  d", "▁x▁▁y", "<s> </s> <unk> <|endoftext|> x",
    "ñ 漢字 🙂 x\x00y \x00", "a b  c", "it's \t 12½ don't", "ab" * 5000, "word " * 6000, "a", "<0x0A>",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """One document per odd text, one of them repeated, with columns that clash with results."""
    rows = [(i, text, "x", -1, 0.5) for i, text in enumerate(ODD_TEXTS)]
    schema = "doc_id long, text string, lang string, n_tokens int, score double"
    return spark.createDataFrame([*rows, rows[3]], schema)
