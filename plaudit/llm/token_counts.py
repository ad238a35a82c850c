"""Token counts of whole texts by a two-tier lookup on the map side.

The first tier is a compact table of the corpus's most frequent pre-tokens and
their token counts, broadcast to every worker.  A pre-token outside it is
encoded once per worker and kept in that worker's memo.  Texts never leave the
task that reads them: the only shuffle is of each task's short summary of
frequent pre-tokens.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.vocabulary import LONGEST, Memo, bound_batches, once_per_worker, ship, spaced_parts

#: Rows of the broadcast table; at under 40 bytes a row it stays below 3 MB.
FREQUENT = 65_536
#: Candidates each task reports for the table, and counters it keeps meanwhile.
REPORTED, TRACKED = 16_384, 200_000


def frequent_pretokens(docs: DataFrame, text_col: str = "text", limit: int = FREQUENT) -> list[str]:
    """The most frequent pre-tokens of up to ``LONGEST`` characters, most frequent first.

    Every text is counted.  Each task drops its rarest counters when it holds
    too many, so counts near the cut are approximate; they only decide which
    tier answers a lookup, never the answer.
    """

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    counts.update([part for part in text.split() if len(part) <= LONGEST])
                    if len(counts) > 2 * TRACKED:
                        counts = Counter(dict(counts.most_common(TRACKED)))
        yield pd.DataFrame(counts.most_common(REPORTED), columns=["part", "n"])

    found = (
        docs.select(F.col(text_col).alias("text"))
        .mapInPandas(summaries, "part string, n long")
        .groupBy("part")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "part")
        .limit(limit)
    )
    return [row.part for row in found.collect()]


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def part_ids(processor: sentencepiece.SentencePieceProcessor, part: str) -> list[int]:
    """Ids of ``part`` with one space in front (an empty part is that space alone)."""
    return processor.encode(part) if part else [processor.piece_to_id("▁")]


def _check_spaces(processor: sentencepiece.SentencePieceProcessor) -> None:
    """Refuse a vocabulary whose pieces span words: counts would not add up."""
    for i in range(processor.get_piece_size()):
        if "▁" in processor.id_to_piece(i).lstrip("▁"):
            raise ValueError("a vocabulary piece spans two words; parts cannot be counted apart")


def token_counter(docs: DataFrame, model: bytes, text_col: str = "text") -> Column:
    """A column with the token count of ``text_col`` under a sentencepiece BPE ``model``.

    The count excludes begin and end ids.  A null or empty text has 0 tokens.
    ``docs`` supplies the frequent pre-tokens of the first tier.
    """
    bound_batches(docs.sparkSession)
    processor = _processor(model)
    _check_spaces(processor)
    parts = frequent_pretokens(docs, text_col)
    lengths = np.array([len(part_ids(processor, part)) for part in parts], dtype=np.uint32)
    tier = ship(docs.sparkSession, (" ".join(parts), lengths, model))
    key = uuid.uuid4().hex

    def build() -> Memo:
        words, sizes, definition = tier.value
        encoder = _processor(definition)
        known = zip(words.split(" "), sizes.tolist()) if len(sizes) else ()
        return Memo(lambda part: len(part_ids(encoder, part)), known)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        look_up = once_per_worker(key, build).__getitem__
        return pd.Series(
            [sum(map(look_up, spaced_parts(t.replace("▁", " ")))) if t else 0 for t in texts],
            dtype="int64",
        )

    return count(F.col(text_col))


def count_tokens(
    docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    Null and empty texts count 0 bytes and 0 tokens; repeated rows are counted
    each; an empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col),
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_counter(docs, model, text_col).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
