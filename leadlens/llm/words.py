"""Hashes of words and word sequences, computed with numpy for whole texts.

Words are what stands between ASCII whitespace. A text's bytes are summed with
powers of an odd number (all modulo 2^64), so that the hash of any word, and then
of any sequence of words, is a difference of two sums.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
# Texts are hashed in stretches of about this many bytes.
STRETCH = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``x`` over all bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


class _Powers:
    """Powers of a base and of its inverse, as many as were needed so far."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, U), np.ones(1, U)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.cumprod(np.r_[U(1), np.full(size - 1, b, U)]) for b in (
                self.base, pow(self.base, -1, 2**64)))
        return self.up[:n], self.down[:n]


_POWERS = [_Powers(b) for b in BASES]


class Sums:
    """Hashes of any stretch of a sequence of numbers."""

    def __init__(self, values: np.ndarray, which: int = 0):
        up, self.down = _POWERS[which].get(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, U)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start]
                     + (end - start).astype(U))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    found, start = [], 0
    while start < len(text):
        end = min(start + STRETCH, len(text))
        while end < len(text) and not _SPACE[text[end]]:  # words are never cut
            end += 1
        part = np.frombuffer(text, np.uint8, end - start, start)
        edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[part], True]))
        found.append(Sums(part.astype(U) + U(1)).hashes(edges[::2], edges[1::2]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, U)
