"""Helpers that turn one text into numbers, for use inside tasks."""

from __future__ import annotations

from zlib import crc32

import numpy as np

#: Odd 64-bit multipliers, one for each place in a window of words.
_PLACES = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` neighbouring codes."""
    n = len(codes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out += codes[i : i + n] * _PLACES[i]
    return mixed(out)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words, lower-cased.

    A text of fewer words has one shingle, of all its words; one without words has none.
    """
    words = utf8((text or "").lower()).split()
    codes = mixed(np.fromiter(map(crc32, words), np.uint64, len(words)))
    return np.unique(windows(codes, min(size, len(words)))) if words else np.empty(0, np.uint64)
