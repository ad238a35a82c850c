"""Toxicity scores by compression distance.

Two zstandard dictionaries are made from labelled text: one of fragments that
toxic documents hold and ordinary ones don't, one of the words of ordinary
documents.  Each window of a text, a word with the spaces around it, is
compressed with both.  Windows that the toxic dictionary makes clearly shorter
speak for toxicity when a text has more of them than clean texts have in as many
windows, so that long texts need more than short ones.  What is usual in clean
texts and the threshold are taken from whole labelled documents that took no part
in making the dictionaries.
"""

from __future__ import annotations

import math
import re
import string
import uuid
from collections import Counter
from collections.abc import Iterable

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.language import held_out
from plaudit.llm.vocabulary import Memo, bound_batches, once_per_worker, ship

#: Labelled sample: documents per label, and characters that the dictionaries read of each.
TOXIC_SAMPLE, ORDINARY_SAMPLE, SAMPLE_CHARS = 1_000, 3_000, 20_000
#: One in so many sampled documents serves the calibration instead.
MEASURED = 4
#: Savings in bytes from which windows are counted.
LEVELS = range(1, 13)
#: Fragments are built from character runs of this length.
RUN = 4
TOXIC_BYTES, ORDINARY_BYTES, LEVEL = 4_000, 16_000, 3
#: Follows every window and ends both dictionaries: zstandard stores inputs it
#: can't shorten as they are and doesn't match an input's last bytes.
PAD = (string.digits + string.ascii_letters + string.digits).encode()


def windows(text: str) -> set[str]:
    """The distinct lower-case words of a text, without punctuation around them."""
    return {word.strip(string.punctuation) for word in text.lower().split()}


def toxic_fragments(toxic: list[set[str]], ordinary: list[set[str]]) -> list[str]:
    """Word fragments typical of toxic documents, the most widespread first."""

    def runs(word: str) -> set[str]:
        spaced = f" {word} "
        return {spaced[i : i + RUN] for i in range(len(spaced) - RUN + 1)}

    def spread(documents: list[set[str]]) -> Counter:
        return Counter(run for own in documents for run in set().union(*map(runs, own)))

    there, elsewhere = spread(toxic), spread(ordinary)
    usual = len(ordinary) / max(1, len(toxic))
    typical = {
        run
        for run, n in there.items()
        if n >= 3 and elsewhere[run] <= len(ordinary) / 1000 and n * usual > 8 * (elsewhere[run] + 1)
    }
    found: Counter = Counter()
    for own in toxic:
        for word in own:
            spaced = f" {word} "
            marks = bytearray(len(spaced))
            for i in range(len(spaced) - RUN + 1):
                if spaced[i : i + RUN] in typical:
                    marks[i : i + RUN] = b"x" * RUN
            found.update(spaced[slice(*m.span())] for m in re.finditer(b"x+", marks))
    return [fragment for fragment, n in found.most_common() if n >= 2]


def dictionary(parts: list[str], size: int) -> bytes:
    """Up to ``size`` bytes of ``parts``, the first ones nearest to the end, and the pad."""
    content = b""
    for part in map(str.encode, parts):
        if len(content) + len(part) > size:
            break
        if part not in content:
            content = part + content
    return content + PAD


class CompressionDistance:
    """How many bytes the toxic dictionary saves on words against the ordinary one.

    ``clean`` holds the profiles of clean texts, which tell how many savings are usual.
    """

    def __init__(self, toxic: bytes, ordinary: bytes, clean: Iterable[list[int]] = ()):
        self._toxic, self._ordinary = map(self._compressor, (toxic, ordinary))
        self.savings = Memo(self._saving)
        # One saving in 1,000 windows is assumed beforehand.
        total, *counts = map(sum, zip([1_000, *(1 for _ in LEVELS)], *clean))
        self._usual = [count / total for count in counts]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False)

    def _saving(self, part: str) -> int:
        window = f" {part.lower().strip(string.punctuation)} ".encode() + PAD
        return len(self._ordinary.compress(window)) - len(self._toxic.compress(window))

    def profile(self, text: str | None) -> list[int]:
        """The number of windows of a text, and of those that save at least each of ``LEVELS``."""
        found = Counter(map(self.savings.__getitem__, (text or "").split()))
        return [found.total(), *(sum(n for saved, n in found.items() if saved >= level) for level in LEVELS)]

    def surprise(self, profile: list[int]) -> float:
        """How unlikely a clean text of as many windows has as many savings; 0 for a usual number.

        The exponent of the Chernoff bound on a Poisson variable, at the level where it is largest.
        """
        windows, *counts = profile
        expected = [windows * usual for usual in self._usual]
        return max(n * math.log(n / mean) - n + mean if n > mean else 0.0 for n, mean in zip(counts, expected))

    def evidence(self, text: str | None) -> float:
        """The surprise at a text's savings; 0 without any."""
        return self.surprise(self.profile(text))


def calibrated(distance: CompressionDistance, toxic: list[list[int]], ordinary: list[list[int]]) -> float:
    """The least evidence that counts as toxic, with the fewest errors by share, from profiles.

    A wrong alarm weighs three times a miss, as ordinary documents are the most.
    """
    high, low = (sorted(map(distance.surprise, profiles)) for profiles in (toxic, ordinary))

    def wrong(limit: float) -> float:
        missed = sum(m < limit for m in high) / max(1, len(high))
        return missed + 3 * sum(m >= limit for m in low) / max(1, len(low))

    return min((n / 4 for n in range(4, 120)), key=lambda limit: (wrong(limit), abs(limit - 5)))


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``text``, ``toxic`` and ``measured`` of sampled documents outside the held-out fifth.

    Copies of a text are either all ``measured``, which is for the calibration, or none.
    """

    def chosen(label: int, limit: int) -> DataFrame:
        return (
            labels.where((F.col(label_col) == label) & ~held_out(id_col))
            .select(F.col(id_col).alias("id"), F.lit(label).alias("toxic"))
            .orderBy(F.xxhash64("id"), "id")
            .limit(limit)
        )

    sample = chosen(1, TOXIC_SAMPLE).union(chosen(0, ORDINARY_SAMPLE))
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .where(F.col("text").isNotNull())
        .join(F.broadcast(sample), "id")  # a fixed number of ids
        .select("text", "toxic", (F.crc32(F.col("text").cast("binary")) % MEASURED == 0).alias("measured"))
    )


def toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Column:
    """A column with the toxicity score of ``text_col``, from 0 to 1; 0.5 and above is toxic.

    Learns from labelled documents only.  Null and empty texts score as texts
    without any toxic window.  Without toxic labels no text reaches 0.5.
    """
    spark, key = docs.sparkSession, uuid.uuid4().hex
    bound_batches(spark)
    sample = labelled_texts(docs, labels, id_col, text_col, label_col)
    learned = set(sample.where("not measured").select("toxic", F.substring("text", 1, SAMPLE_CHARS)).collect())
    made_of = [[windows(text) for toxic, text in sorted(learned) if toxic == label] for label in (1, 0)]
    common = Counter(word for own in made_of[1] for word in own).most_common(5_000)
    contents = ship(
        spark,
        (
            dictionary(toxic_fragments(*made_of), TOXIC_BYTES),
            dictionary([f" {word} " for word, _ in common], ORDINARY_BYTES),
        ),
    )

    @F.pandas_udf("array<long>")
    def profile(texts: pd.Series) -> pd.Series:
        distance = once_per_worker((key, "profile"), lambda: CompressionDistance(*contents.value))
        return texts.map(distance.profile)

    measured = sample.where("measured").select("toxic", F.xxhash64("text").alias("copy"), profile("text").alias("profile"))
    profiles = {(row.toxic, row.copy): row.profile for row in measured.collect()}
    high, low = ([own for (toxic, _), own in profiles.items() if toxic == label] for label in (1, 0))
    limit = calibrated(CompressionDistance(*contents.value, low), high, low) if made_of[0] or high else math.inf
    shipped = ship(spark, (limit, low))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        threshold, clean = shipped.value
        if threshold == math.inf:
            return pd.Series(0.0, index=texts.index)
        evidence = once_per_worker(key, lambda: CompressionDistance(*contents.value, clean)).evidence
        return pd.Series([1 / (1 + math.exp(threshold - evidence(text))) for text in texts])

    return score(F.col(text_col))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Per document: ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5 on).

    Repeated rows are scored each, an empty table gives an empty result, and
    columns other than those named are ignored.
    """
    found = toxicity(docs, labels, id_col, text_col, label_col)
    return docs.select(id_col, held_out(id_col).alias("held_out"), found.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
