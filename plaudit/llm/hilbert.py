"""Places of vectors on a Hilbert curve, which visits near points one after another."""

from __future__ import annotations

import numpy as np

#: Dimensions that take part, and bits of a place.
DIMENSIONS, PLACE_BITS = 12, 60


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells``, whose values have ``bits`` bits each.

    From the coarsest bit down, each cube's part of the curve is turned: a
    dimension whose bit is set mirrors the finer bits of the first dimension,
    one whose bit isn't swaps them with it.
    """
    axes = [axis.copy() for axis in cells.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swapped = np.where(is_set, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(is_set, finer, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    places = np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | (axis ^ flips) >> bit & 1
    return places


def places_of_directions(vectors: np.ndarray) -> np.ndarray:
    """Places by the first dimensions of vectors, whatever their lengths."""
    width = min(vectors.shape[1], DIMENSIONS)
    bits = min(PLACE_BITS // width, 16)
    lengths = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(lengths > 0, lengths, 1)
    spread = np.sqrt((scaled**2).mean(axis=1, keepdims=True))
    typical = scaled[:, :width] / np.where(spread > 0, spread, 1)
    cells = np.clip((typical + 2) / 4 * 2**bits, 0, 2**bits - 1)
    return hilbert_places(cells.astype(np.int64), bits)
