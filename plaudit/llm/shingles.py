"""Hashed word shingles of texts, computed for many texts at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Bytes of text handled at once; each needs some 60 bytes of memory meanwhile.
CHUNK_BYTES = 1 << 18


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _letters() -> np.ndarray:
    """A random number per byte, the same for both cases of A to Z."""
    numbers = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
    numbers[ord("A") : ord("Z") + 1] = numbers[ord("a") : ord("z") + 1]
    return numbers


_LETTERS = _letters()
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode())
        size += len(chunk[-1]) + 1
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text, its distinct ``size``-word shingles as sorted 64-bit hashes.

    Words are runs without white space, with A to Z in lower case.  A text with
    fewer words has one shingle of all of them; one without words has none.
    """
    for chunk in _chunks(texts):
        data = np.frombuffer(b" " + b" ".join(chunk) + b" ", dtype=np.uint8)
        space = _SPACES[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        # A word's hash is a polynomial in its bytes, read off from running sums.
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[data] * _powers(_STEP, len(data)), dtype=np.uint64)])
        words = mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
        shingles = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for i in range(size):
            shingles = mixed(shingles * _STEP + words[i : len(words) - size + 1 + i])
        edges = np.cumsum([0, *(len(text) + 1 for text in chunk)])
        first = np.searchsorted(starts, edges + 1)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(shingles[a : b - size + 1])
            elif b > a:
                yield np.frombuffer(hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest(), np.uint64)
            else:
                yield words[:0]
