"""Fast 64-bit hashes of the words of a text and of runs of them, with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(FACTOR, -1, 1 << 64)


@lru_cache(maxsize=64)
def _powers(factor: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of a factor, in 64 bits."""
    powers = np.full(1 << bits, factor, np.uint64)
    powers[0] = 1
    return powers.cumprod(dtype=np.uint64)


def mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (value ^ (value >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text start and end; white space is space and 9 to 13."""
    letters = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(letters) + 2, np.int8)
    inside[1:-1] = (letters != 32) & ((letters < 9) | (letters > 13))
    turns = np.diff(inside)
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]`` that does not depend on where it stands."""
    bits = max(len(values), 15).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(FACTOR, bits)[: len(values)], dtype=np.uint64, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, bits)[starts])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word."""
    data = text.encode()
    starts, ends = word_bounds(data)
    return run_hashes(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), starts, ends)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words."""
    at = np.arange(max(len(words) - length + 1, 0))
    return run_hashes(words, at, at + length)
