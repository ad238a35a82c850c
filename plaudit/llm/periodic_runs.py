"""Periodic runs: stretches of a text that say the same words four times over or more.

A word in such a run returns at least four times within it.  Words that are too
rare in their segment of the text therefore lie in no run and split the segment;
the parts are searched for rare words again until none is left.  The surviving
segments are compared with themselves at every lag.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.vocabulary import bound_batches, free_worker

#: A run has at least this many words, and this many times its period.
MIN_WORDS, MIN_REPEATS = 6, 4


def surviving_words(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of words that may lie in a run, and the number of each one's segment.

    ``words`` are the numbered words of several texts, ``texts`` their texts' numbers.
    """
    places, segments, kept = np.arange(len(words)), texts, []
    while len(places):
        splits = np.flatnonzero((np.diff(places) > 1) | (np.diff(segments) != 0)) + 1
        lengths = np.diff(np.concatenate([[0], splits, [len(places)]]))
        segments = np.repeat(np.arange(len(lengths)), lengths)
        pairs = segments * (words.max() + 1) + words[places]
        _, pair, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        fits = (counts[pair] >= MIN_REPEATS) & (lengths[segments] >= MIN_WORDS)
        stable = (np.bincount(segments, fits) == lengths)[segments]
        kept.append(places[stable])
        places, segments = places[fits & ~stable], segments[fits & ~stable]
    places = np.sort(np.concatenate([*kept, places]))
    splits = (np.diff(places, prepend=-1) > 1) | (np.diff(texts[places], prepend=-1) != 0)
    return places, np.cumsum(splits)


def _matches(keys: np.ndarray, start: int, lag: int) -> int:
    """How many places from ``start`` on equal the one ``lag`` places later."""
    found, size = 0, 64
    while True:
        later = keys[start + found + lag : start + found + lag + size]
        differ = keys[start + found : start + found + len(later)] != later
        if differ.any():
            return found + int(differ.argmax())
        found += len(later)
        if len(later) < size:
            return found
        size *= 2


def lag_scan(keys: np.ndarray, max_lag: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of the runs among ``keys`` with periods up to ``max_lag``.

    A run of period q has four places, q apart, among the multiples of q, so
    only those are compared at first.  Two runs of different periods overlap by
    less than the sum of the periods; what lies deeper inside a known run
    repeats with a multiple of that run's period and is passed over.
    """
    runs, backwards = [], keys[::-1]
    known_end = np.zeros(len(keys), dtype=np.int64)
    for lag in range(1, max_lag + 1):
        sample = keys[::lag]
        same = sample[1:] == sample[:-1]
        hits = np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) * lag
        end = 0
        for hit in hits[known_end[hits] <= hits + 3 * lag].tolist():
            if hit < end:
                continue
            start = hit - _matches(backwards, len(keys) - hit - lag, lag)
            end = hit + _matches(keys, hit, lag)
            length = end + lag - start
            if length >= max(MIN_WORDS, MIN_REPEATS * lag) and known_end[start] < end + lag:
                runs.append((start, length, lag))
                inside = known_end[start : end + lag]
                np.maximum(inside, end + lag, out=inside)
    return runs


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Each text's runs as ``start, length, period``, in this order; ``texts`` are lists of words."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    lengths = np.array([len(words) for words in texts])
    if not lengths.sum():
        return found
    words = pd.factorize(np.array(list(chain.from_iterable(texts)), dtype=object))[0]
    text_of = np.repeat(np.arange(len(texts)), lengths)
    places, segments = surviving_words(words, text_of)
    if len(places):
        first = np.cumsum(lengths) - lengths
        longest = int(np.bincount(segments).max())
        for start, length, period in lag_scan(segments * (words.max() + 1) + words[places], longest // MIN_REPEATS):
            text = text_of[places[start]]
            found[text].append((int(places[start] - first[text]), length, period))
    return [sorted(runs) for runs in found]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words, of every run only those of its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def _described(texts: pd.Series) -> pd.DataFrame:
    free_worker()
    split = [(text or b"").split() for text in texts]
    rows = []
    for words, runs in zip(split, runs_of_texts(split)):
        starts, lengths, periods = zip(*runs) if runs else ((), (), ())
        rows.append((starts, lengths, periods, b" ".join(without_repeats(words, runs))))
    return pd.DataFrame(rows, columns=["start", "length", "period", "text"])


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``runs``, an array of ``start, length, period``, and ``text`` without the repeats.

    Words are runs of signs other than white space, counted from 0.  A run is a
    stretch of words in which words ``period`` apart are equal, with no smaller
    period and no further word on either side that keeps it; it has at least
    six words and four periods.  Runs may overlap.  ``text`` joins the words
    that no run repeats by single spaces.  A null or empty text has no runs and
    an empty text; a text of any length is searched whole; repeated rows get a
    row each; an empty table gives an empty result, and columns other than the
    two named are ignored.
    """
    bound_batches(docs.sparkSession)
    described = F.pandas_udf(_described, "start array<long>, length array<long>, period array<long>, text binary")
    found = docs.select(F.col(id_col), described(F.col(text_col).cast("binary")).alias("found"))
    runs = F.arrays_zip("found.start", "found.length", "found.period")
    return found.select(id_col, runs.alias("runs"), F.col("found.text").cast("string").alias("text"))


def _most_repeated(runs: str) -> Column:
    """The run with the greatest length / period, compared exactly; ties to the first one."""

    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        later = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(more != 0, more).otherwise(later)).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def summarize_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of runs, the most repeated one, and digests of all runs and of the text.

    The digests are of one ``start,length,period`` line per run, and of the text
    without repeats.  Documents without a run have nulls for the most repeated one.
    """
    found = find_periodic_runs(docs, id_col, text_col).withColumn("top", _most_repeated("runs"))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
