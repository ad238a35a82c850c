"""License notices found by ordered signature rules.

A text is reduced to its words.  Rules whose keyword it contains are tried; where
detections overlap, one that lies inside another of the same or a higher level
is dropped, so that "GNU General Public License, version 3" is one detection.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.license_rules import RULES, SPDX_IDENTIFIERS
from plaudit.llm.vocabulary import bound_batches, free_worker

#: How sure a detection of each level is that the text carries a license.
CONFIDENCE = (0.3, 0.6, 0.9, 1.0)

#: Phrases that are counted wherever their words follow one another, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Signs other than digits, letters and bytes of non-ASCII signs separate words.
_FOLDED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


class Rule(NamedTuple):
    order: int
    level: int
    label: str
    pattern: re.Pattern[bytes]


class Detection(NamedTuple):
    """Bytes ``start`` to ``end`` of a text's joined words, and the rule that matches them."""

    start: int
    end: int
    rule: Rule


def joined_words(text: bytes) -> bytes:
    """The words in lower case, each between single spaces."""
    words = text.translate(_FOLDED).split()
    return b" %b " % b" ".join(words) if words else b" "


def _whole_words(pattern: str) -> re.Pattern[bytes]:
    pattern = pattern.replace(" ... ", "(?: [^ ]+){0,4} ")
    return re.compile(f"(?<= )(?:{pattern})(?= )".encode())


def rules_by_keyword() -> list[tuple[re.Pattern[bytes], list[Rule]]]:
    """The rules that each keyword opens."""
    rules: dict[str, list[Rule]] = defaultdict(list)
    keyword = ""
    for order, line in enumerate(filter(None, RULES.split("\n"))):
        if line[0] == "[":
            keyword = line.strip("[]")
        else:
            level, label, pattern = line.split(" ", 2)
            rules[keyword].append(Rule(order, int(level), label, _whole_words(pattern)))
    for order, name in enumerate(SPDX_IDENTIFIERS.split()):
        words = re.sub("[-.]", " ", name.lower())
        rule = Rule(order, 2, name.lower(), _whole_words(f"spdx license identifier {words}"))
        rules["spdx license identifier"].append(rule)
    return [(re.compile(keyword.encode()), own) for keyword, own in rules.items()]


_RULES = rules_by_keyword()
_PHRASES = [(f" {phrase} ".encode(), label) for phrase, label in PHRASES.items()]


def without_contained(found: list[Detection]) -> list[Detection]:
    """The detections that lie inside no other of the same or a higher level, in order.

    Of detections of the same place and level, the first rule's stays.
    """
    kept: list[Detection] = []
    for level in sorted({each.rule.level for each in found}, reverse=True):
        starts = [each.start for each in kept]
        ends = list(accumulate((each.end for each in kept), max))
        reach, own = 0, []
        for each in sorted((f for f in found if f.rule.level == level), key=lambda f: (f.start, -f.end, f.rule.order)):
            before = bisect_right(starts, each.start)
            if each.end > max(reach, ends[before - 1] if before else 0):
                own.append(each)
                reach = each.end
        kept = sorted(kept + own)
    return kept


def detections(words: bytes) -> list[Detection]:
    """What the rules find in a text's joined words."""
    return without_contained([
        Detection(*match.span(), rule)
        for keyword, rules in _RULES
        if keyword.search(words)
        for rule in rules
        for match in rule.pattern.finditer(words)
    ])


def phrase_places(words: bytes) -> list[tuple[int, str]]:
    """Where each of ``PHRASES`` starts in a text's joined words, and its label."""
    places = []
    for phrase, label in _PHRASES:
        at = words.find(phrase)
        while at >= 0:
            places.append((at + 1, label))
            at = words.find(phrase, at + 1)
    return places


def _scanned(texts: pd.Series) -> pd.DataFrame:
    free_worker()
    rows = []
    for text in texts:
        words = joined_words(text or b"")
        found, places = detections(words), phrase_places(words)
        spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32) if found or places else np.zeros(0)
        starts = np.searchsorted(spaces, [place for place, _ in places]) - 1
        rows.append((
            words.count(b" ") - 1,
            len(places),
            int(starts.min()) if places else None,
            int(starts.max()) if places else None,
            sorted({label for _, label in places}),
            [each.rule.label for each in found],
            np.searchsorted(spaces, [each.start for each in found]) - 1,
            np.searchsorted(spaces, [each.end for each in found]) - 1,
            max((CONFIDENCE[each.rule.level] for each in found), default=0.0),
        ))
    names = ["n_words", "n_base", "first_word", "last_word", "phrases", "label", "first", "last", "score"]
    return pd.DataFrame(rows, columns=names).astype({"first_word": "Int64", "last_word": "Int64"})


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its licenses, and where they are stated.

    ``n_words``: its words, which are runs of digits, letters and non-ASCII signs.
    ``n_base``, ``first_word``, ``last_word``: how often ``PHRASES`` occur, and the
    first and last word, counted from 0, at which one starts (else null).
    ``base_labels`` and ``labels``: the labels of those phrases, and of the phrases
    and rules together, sorted and joined by commas.  ``score``: the confidence of
    the surest detection, 0 without one.  ``detections``: every rule's ``label``
    with its ``first`` and ``last`` word.  A null text is an empty one, which has
    no words and labels; texts of any length are scanned whole; repeated rows get
    a row each; an empty table gives an empty result, and columns other than the
    two named are ignored.
    """
    bound_batches(docs.sparkSession)
    scanned = F.pandas_udf(
        _scanned,
        "n_words long, n_base long, first_word long, last_word long, phrases array<string>, "
        "label array<string>, first array<long>, last array<long>, score double",
    )
    found = docs.select(F.col(id_col), scanned(F.col(text_col).cast("binary")).alias("found"))
    every = F.array_sort(F.array_union("found.phrases", "found.label"))
    return found.select(
        id_col,
        "found.n_words",
        "found.n_base",
        "found.first_word",
        "found.last_word",
        F.array_join("found.phrases", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        "found.score",
        F.arrays_zip("found.label", "found.first", "found.last").alias("detections"),
    )
