"""Polynomial hashes of any part of a byte string, from hashes of its prefixes."""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_LETTERS = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return _powers(_BASE, count), _powers(pow(_BASE, -1, 1 << 64), count)


#: Tables for most texts; those for longer ones go with their text.
_USUAL = 1 << 17
_usual_tables = functools.cache(lambda: _tables(_USUAL))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each value, so that any of them can choose a bucket."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class PrefixHashes:
    def __init__(self, data: np.ndarray):
        powers, self.inverse = _usual_tables() if len(data) < _USUAL else _tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * powers[: len(data)], out=self.sums[1:])

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each part from ``starts`` to before ``ends``; equal bytes give equal hashes wherever they lie."""
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each position on."""
        count = max(0, len(self.sums) - width)
        return (self.sums[width:] - self.sums[:count]) * self.inverse[:count]
