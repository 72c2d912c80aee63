"""Words of a text as numbers, computed on its UTF-8 bytes with array operations.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np

_BASE, _WINDOW = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least n of each."""
    if len(_powers["up"]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            factors = np.full(1 << (n - 1).bit_length(), base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blanks(data: np.ndarray) -> np.ndarray:
    return _BLANK[data]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each word of the text, in order."""
    edge = np.diff(np.concatenate(([True], blanks(data), [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _tables(len(data) + 1)
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; empty if the text is shorter."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    found = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        found = found * _WINDOW + words[k : k + n]
    return mixed(found)


def runs(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the run of ``size`` words at each of ``starts``, whatever the size, in one step each."""
    up, down = _tables(len(words) + 1)
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)))
    return mixed((sums[starts + size] - sums[starts]) * down[starts])
