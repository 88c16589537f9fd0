"""Stable 64-bit hashes of words and of runs of consecutive words."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive hashes."""
    count = max(0, len(hashes) - length + 1)
    mixed = np.zeros(count, np.uint64)
    for k in range(length):
        mixed = mixed * MULTIPLIER + hashes[k : k + count]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Position of the minimum of every window of ``window`` values, the first
    of equal ones. A text shorter than the window has one window."""
    window = min(window, len(values))
    if not window:
        return np.zeros(0, np.int64)
    # Minima of blocks of doubled length, as in a sparse table; two of them cover a window.
    best, length = np.arange(len(values)), 1
    while 2 * length <= window:
        left, right = best[:-length], best[length:]
        best = np.where(values[right] < values[left], right, left)
        length *= 2
    left, right = best[: len(values) - window + 1], best[window - length :]
    return np.where(values[right] < values[left], right, left)
