"""Substring fingerprints of a byte buffer, computed with NumPy.

A polynomial hash modulo 2**64 over random byte values.  One pass builds the
prefix sums; every substring then costs one subtraction and one product, so
all windows of a text are hashed without a Python loop.
"""

from __future__ import annotations

import sys

import numpy as np

from apronflow.functions.shipping import ship_by_value

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


class Fingerprints:
    """Hashes substrings; make one per task, it keeps its tables of powers."""

    def __init__(self, seed: int = 7):
        self.values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base & MASK, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def prefix(self, data: np.ndarray) -> np.ndarray:
        self._powers(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], dtype=np.uint64, out=out[1:])
        return out

    def spans(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit value for each substring [start, end)."""
        return scramble((prefix[ends] - prefix[starts]) * self.down[starts])

    def word_windows(self, text: str | None, width: int) -> tuple[np.ndarray, int]:
        """Fingerprints of all ``width``-word windows in text order, and the
        number of words.  Words are runs without ASCII white space, A-Z
        lower-cased; a shorter text gives its whole sequence as one window."""
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64), 0
        data = np.frombuffer(b" ".join(words), np.uint8)
        ends = np.append(np.flatnonzero(data == 32), len(data))
        starts = np.append(0, ends[:-1] + 1)
        k = min(width, len(words))
        return self.spans(self.prefix(data), starts[:len(words) - k + 1], ends[k - 1:]), len(words)


ship_by_value(__name__)
