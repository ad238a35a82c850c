"""Tokenizer files and per-worker memo tables for pre-token results.

Both supported tokenizer families never form a token across a single space, so
a text's tokens are the concatenation of the tokens of its space-led parts.
Parts repeat heavily, and each Python worker keeps the results of the ones it
has met in a :class:`Memo`.
"""

from __future__ import annotations

import ctypes
import gc
import os
import re
from collections.abc import Callable, Hashable, Iterable

import pyarrow as pa
from pyspark.sql import SparkSession

_RUNS = re.compile(" +[^ ]*")

#: Memo entries a worker keeps; at roughly 250 bytes each this is about 75 MB.
MEMO_LIMIT = 300_000
#: Characters of the longest word that a worker remembers.  In scripts without
#: spaces, a "word" can be a whole text.
LONGEST = 32
#: Texts in one batch for a Python worker.
BATCH_TEXTS = 1_000


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's bytes, read on the driver so that tasks need no shared path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def bound_batches(spark: SparkSession) -> None:
    """Have Python workers of this session hold at most ``BATCH_TEXTS`` texts at once.

    Spark hands over 10,000 rows by default, which suits numbers but not texts of
    many pages.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_TEXTS:
        spark.conf.set(name, str(BATCH_TEXTS))


def ship(spark: SparkSession, value):
    """Broadcast ``value``; callers pass only objects whose size has a fixed bound."""
    return spark.sparkContext.broadcast(value)


_built: dict = {}


def _return_memory() -> None:
    """Hand this worker's unused memory back to the machine, which it shares with the executor.

    Python, Arrow and the C library otherwise keep what they have freed for later use.
    """
    gc.collect()  # values and their memo tables refer to one another
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def once_per_worker(key: Hashable, build: Callable):
    """``build()``'s value, kept by this Python worker until another key is asked for.

    Workers outlive their tasks, so only one such value may stay in memory.
    """
    if key not in _built:
        _built.clear()
        _return_memory()
        _built[key] = build()
    return _built[key]


def free_worker() -> None:
    """Drop what earlier operators left in this Python worker, and the memory they used."""
    _built.clear()
    _return_memory()


class Memo(dict):
    """A dictionary that computes missing values and forgets them at a fixed size.

    ``seed`` entries are the permanent first tier; computed entries form the
    second tier, which is emptied whenever it reaches ``limit``.  Values of keys
    over ``LONGEST`` are computed each time.
    """

    def __init__(self, compute: Callable, seed: Iterable = (), limit: int = MEMO_LIMIT):
        super().__init__(seed)
        self._seed, self._compute = dict(self), compute
        self._limit = limit + len(self)

    def __missing__(self, key):
        if len(key) > LONGEST:
            return self._compute(key)
        if len(self) >= self._limit:
            self.clear()
            self.update(self._seed)
        value = self[key] = self._compute(key)
        return value


def spaced_parts(text: str) -> list[str]:
    """The parts of ``" " + text`` that each start with a run of spaces, minus one space.

    ``"a b"`` gives ``["a", "b"]`` and ``"a  b"`` gives ``["a", " b"]``, so a
    part always stands for itself with exactly one more space in front.
    """
    if "  " in text or text[:1] == " ":
        return [part[1:] for part in _RUNS.findall(" " + text)]
    return text.split(" ")
