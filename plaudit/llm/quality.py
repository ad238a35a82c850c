"""Quality rules: text statistics and lines that many documents of a host repeat.

Normalized lines are hashed and counted over the different documents of each
host.  Lines above the limit, such as notices and menus, are taken out, and a
document of which little else remains is rejected.  Near copies count as one
document, so that copies of a text don't turn it into boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.jaccard_groups import similar_groups
from plaudit.llm.vocabulary import bound_batches, free_worker
from plaudit.operators.joins import broadcast_if_small
from plaudit.sources.storage import store_rows

#: A line is repeated boilerplate above this number of a host's documents.
LINE_DOCUMENTS = 20
#: A document is depleted when less than this share of its words remains.
REMAINING_SHARE = 0.2
#: Most repeated lines that every task gets to know at once, at 8 bytes each.
LISTED_LINES = 50_000

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
_WORD = re.compile(WORD)
_SYMBOL = re.compile(r"[#*$%&|<>]")

STATISTICS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
}


def repeated_words(words: list[str], size: int = 3) -> int:
    """Words that lie in a ``size``-word window found twice or more."""
    grams = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(grams)
    if len(counts) == len(grams):
        return 0
    starts = np.array([counts[gram] > 1 for gram in grams])
    covered = np.zeros(len(words), dtype=bool)
    for i in range(size):
        covered[i : i + len(starts)] |= starts
    return int(covered.sum())


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """The values of ``STATISTICS``."""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        sum(map(len, words)),
        len(_SYMBOL.findall(text)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _all_statistics(texts: pd.Series) -> pd.DataFrame:
    free_worker()
    return pd.DataFrame([text_statistics(text or "") for text in texts], columns=[*STATISTICS])


def _normalized(line: Column) -> Column:
    """A line without regard to case, digits and spacing."""
    folded = F.regexp_replace(F.lower(line), r"\d", "0")
    return F.trim(F.regexp_replace(folded, r"[\x20\x09-\x0D]+", " "))


def _frequent(lines: DataFrame, document: str) -> DataFrame:
    """The ``host, line`` found in more than ``LINE_DOCUMENTS`` different values of ``document``."""
    return (
        lines.select("host", "line", document)
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("among"))
        .where(F.col("among") > LINE_DOCUMENTS)
        .select("host", "line")
    )


def repeated_lines(texts: DataFrame) -> tuple[DataFrame, list[str]]:
    """``repeated``, the hashes of lines that are boilerplate on a host, and the columns to join it on.

    ``texts`` has ``host``, ``text_hash`` and ``text``.  Near copies are searched for
    among texts that consist for the most part of lines that many texts share; a
    text with more of its own to say counts for itself.  Usually few lines are repeated, and
    each host gets one list.  Above ``LISTED_LINES`` every text gets a list of its own.
    """
    found = F.filter(F.array_distinct(F.transform(F.split("text", "\n"), _normalized)), lambda x: x != "")
    entries = F.transform(found, lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("size")))
    total = F.aggregate("lines", F.lit(0), lambda size, entry: size + entry["size"]).alias("total")
    lines = store_rows(texts.select("host", "text_hash", entries.alias("lines")), "document-lines").select(
        "host", "text_hash", total, F.inline("lines")
    )
    often = store_rows(_frequent(lines, "text_hash"), "frequent-lines")
    shared = store_rows(lines.join(broadcast_if_small(often), ["host", "line"]).distinct(), "shared-lines")
    if not shared.isEmpty():
        mostly = shared.groupBy("host", "text_hash").agg(F.sum("size").alias("shared"), F.first("total").alias("total"))
        mostly = store_rows(mostly.where("2 * shared > total").select("text_hash").distinct(), "mostly-shared-texts")
        groups = similar_groups(
            texts.join(broadcast_if_small(mostly), "text_hash", "left_semi"), id_col="text_hash"
        ).select("text_hash", "component_id")
        grouped = shared.join(store_rows(groups.distinct(), "text-groups"), "text_hash", "left")
        document = F.coalesce("component_id", "text_hash")
        often = store_rows(_frequent(grouped.withColumn("document", document), "document"), "repeated-lines")
    hashes = F.collect_set("line").alias("repeated")
    if often.count() <= LISTED_LINES:
        return F.broadcast(often.groupBy("host").agg(hashes)), ["host"]
    return shared.join(often, ["host", "line"]).groupBy("host", "text_hash").agg(hashes), ["host", "text_hash"]


def _judged(docs: DataFrame, min_words: int, columns: list[str], text_col: str, host_col: str) -> DataFrame:
    """``columns`` of every document as ``doc``, and what :func:`judge_quality` finds."""
    bound_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.struct(*columns).alias("doc"),
        F.coalesce(F.col(host_col), F.lit("")).alias("host"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    statistics = F.pandas_udf(_all_statistics, ", ".join(f"{name} {kind}" for name, kind in STATISTICS.items()))
    own = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("repeated", F.xxhash64(_normalized(x))))
    remaining = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(own, "\n"))
    share = F.when((F.col("remaining") == F.col("text")) | (F.col("n_words") == 0), 0.0).otherwise(
        1 - F.regexp_count("remaining", F.lit(WORD)) / F.col("n_words")
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    repeated, keys = repeated_lines(texts.drop("doc"))
    return (
        texts.withColumn("found", statistics("text"))
        .join(repeated, keys, "left")
        .select("doc", "found.*", "text", remaining.alias("remaining"))
        .withColumns({"base_failed": failed, "removed_share": share})
        .withColumn("kept", ~F.col("base_failed") & (F.col("removed_share") <= 1 - REMAINING_SHARE))
    )


def judge_quality(
    docs: DataFrame,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Per document: its statistics, ``base_failed``, ``removed_share``, ``kept`` and ``text``.

    ``base_failed``: fewer than ``min_words`` words, or over half of them in
    repeated 3-word windows.  Others are kept unless repeated lines hold most of
    their words.  ``text`` is the text without its repeated lines.  Null
    texts count as empty and fail; documents without a host form one host;
    repeated rows are judged each; an empty table gives an empty result;
    columns other than those named are ignored.
    """
    return _judged(docs, min_words, [id_col], text_col, host_col).select(
        f"doc.{id_col}", *STATISTICS, "base_failed", "removed_share", "kept", F.col("remaining").alias("text")
    )


def good_documents(
    docs: DataFrame, min_words: int = 50, text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with all columns and without repeated lines."""
    others = [name for name in docs.columns if name != text_col]
    judged = _judged(docs, min_words, others, text_col, host_col).where("kept")
    return judged.select("doc.*", F.col("remaining").alias(text_col)).select(docs.columns)
