"""Periods in which reviewers used a word far more than usual."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import rating_words
from plaudit.operators.words import remove_stop_words
from plaudit.sources.storage import store_rows


def burst_months(gains: np.ndarray, start_cost: float, tolerance: np.ndarray) -> np.ndarray:
    """Which months of each row to call a burst, so that gains less starts are greatest.

    Of equal choices (within ``tolerance``), that with the fewest burst months wins.
    All rows are solved at once, month by month, for both states of the last month.
    """
    rows, months = gains.shape
    calm, calm_n = np.zeros(rows), np.zeros(rows, dtype=int)
    burst, burst_n = np.full(rows, -np.inf), np.zeros(rows, dtype=int)
    before = np.zeros((2, rows, months), dtype=bool)

    def better(new: np.ndarray, new_n: np.ndarray, old: np.ndarray, old_n: np.ndarray) -> np.ndarray:
        return (new > old + tolerance) | ((new >= old - tolerance) & (new_n < old_n))

    for month in range(months):
        ends = better(burst, burst_n, calm, calm_n)
        goes_on = ~better(calm - start_cost, calm_n, burst, burst_n)
        before[0, :, month], before[1, :, month] = ends, goes_on
        next_calm, next_calm_n = np.where(ends, burst, calm), np.where(ends, burst_n, calm_n)
        burst = np.where(goes_on, burst, calm - start_cost) + gains[:, month]
        burst_n = np.where(goes_on, burst_n, calm_n) + 1
        calm, calm_n = next_calm, next_calm_n
    state = better(burst, burst_n, calm, calm_n)
    found = np.zeros((rows, months), dtype=bool)
    for month in reversed(range(months)):
        found[:, month] = state
        state = np.where(state, before[1, :, month], before[0, :, month])
    return found


def word_bursts(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Unbroken runs of months in which a word was used at about twice its usual rate.

    Calling a month a burst gains or loses by how well twice the usual rate explains
    its reviews, and every run costs the logarithm of the number of months.  A use gains
    ln 2 at most, so words too rare to pay for a run are left out beforehand.  Months
    without reviews are skipped.
    """
    month = F.trunc("review_date", "month").alias("month")
    dated = reviews.where(F.col("review_date").isNotNull())
    months = sorted(tuple(row) for row in dated.groupBy(month).count().collect())
    names, sizes = [name for name, _ in months], np.array([n for _, n in months], dtype=float)
    start_cost, total = math.log(max(1, len(months))), sizes.sum()

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = {name: i for i, name in enumerate(names)}
        for words in batches:
            uses = np.zeros((len(words), len(names)))
            for i, entries in enumerate(words["entries"]):
                for entry in entries:
                    uses[i, place[entry["month"]]] = entry["n"]
            usual = uses.sum(axis=1, keepdims=True) / total
            unused = sizes - uses
            gains = uses * math.log(2) + unused * np.log((1 - 2 * usual) / (1 - usual))
            cost = -(uses * np.log(usual) + unused * np.log1p(-usual)).sum(axis=1)
            burst = np.pad(burst_months(gains, start_cost, 1e-9 * cost), ((0, 0), (1, 1))).astype(np.int8)
            change = np.diff(burst, axis=1)
            found = []
            for (i, first), (_, end) in zip(np.argwhere(change == 1), np.argwhere(change == -1)):
                run = slice(first, end)
                found.append((words["word"].iloc[i], names[first], names[end - 1], int(uses[i, run].sum()), gains[i, run].sum()))
            yield pd.DataFrame(found, columns=["word", "first_month", "last_month", "review_count", "strength"])

    words = dated.select(month, F.explode(F.array_distinct(rating_words("review_body"))).alias("word"))
    counts = store_rows(
        remove_stop_words(words, stop_words).groupBy("word", "month").agg(F.count("*").alias("n")), "monthly-words"
    )
    often = counts.groupBy("word").agg(F.collect_list(F.struct("month", "n")).alias("entries"), F.sum("n").alias("uses"))
    often = often.where((F.col("uses") * math.log(2) > start_cost) & (2 * F.col("uses") < float(total)))
    return often.select("word", "entries").mapInPandas(
        runs, "word string, first_month date, last_month date, review_count long, strength double"
    )
