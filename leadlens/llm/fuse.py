"""Binary fuse filters over 64-bit digests, built and asked with numpy.

About 9 bits per key. A key in the filter is always found; another one is taken
for it once in 256 times. A filter can't be changed after it is built.
"""

from __future__ import annotations

import math

import numpy as np


def _places(keys: np.ndarray, seed: int, segment: int, segments: int):
    """Three slots in neighbouring segments and a one-byte fingerprint for each key."""
    h = keys.astype(np.uint64) ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    mask = np.uint64(segment - 1)
    first = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    slots = np.stack([first,
                      (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask),
                      (first + np.uint64(2 * segment)) ^ (h & mask)], axis=1).astype(np.int64)
    return slots, ((h ^ (h >> np.uint64(24))) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """(seed, segment length, segments, table) for distinct keys.

    Slots that only one key uses are taken off round by round; the table is then
    filled in reverse, so that a key's three slots XOR to its fingerprint.
    """
    n = len(keys)
    segment = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(room / segment) - 2)
    for seed in range(1, 1000):
        slots, prints = _places(keys, seed, segment, segments)
        size = (segments + 2) * segment
        users = np.bincount(slots.ravel(), minlength=size)
        total = np.bincount(slots.ravel(), np.repeat(np.arange(n), 3), size).astype(np.int64)
        rounds, left = [], n
        while len(single := np.flatnonzero(users == 1)):
            taken, where = np.unique(total[single], return_index=True)
            rounds.append((taken, single[where]))
            gone = slots[taken].ravel()
            users -= np.bincount(gone, minlength=size)
            total -= np.bincount(gone, np.repeat(taken, 3), size).astype(np.int64)
            left -= len(taken)
        if not left:
            table = np.zeros(size, np.uint8)
            for taken, slot in reversed(rounds):
                a, b, c = slots[taken].T
                table[slot] = prints[taken] ^ table[a] ^ table[b] ^ table[c]
            return seed, segment, segments, table.tobytes()
    raise ValueError("the keys are not distinct")


def contains(keys: np.ndarray, seed: int, segment: int, segments: int, table: bytes) -> np.ndarray:
    slots, prints = _places(keys, seed, segment, segments)
    t = np.frombuffer(table, np.uint8)
    return t[slots[:, 0]] ^ t[slots[:, 1]] ^ t[slots[:, 2]] == prints
