"""A minimal perfect hash over 64-bit keys, built and probed in whole numpy arrays."""

from __future__ import annotations

import numpy as np

MIX = 0x9E3779B97F4A7C15


def spread(keys: np.ndarray, level: int) -> np.ndarray:
    """Hash the keys anew for each level."""
    x = keys ^ np.uint64((level + 1) * MIX % 2**64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


class PerfectHash:
    """Maps n distinct keys to 0..n-1 in about four bits a key.

    Each level is a bit array.  A key that has its bit to itself stays there,
    and the others move on to the next, smaller level.  A key's number is the
    count of set bits before its own.  Keys that are not in the set get an
    arbitrary number or -1, so callers compare a stored fingerprint.
    """

    def __init__(self, sizes: list[int], words: np.ndarray):
        self.sizes = sizes
        self.words = words
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, parts = [], []
        while len(keys):
            size = 64 * (1 + len(keys) // 42)
            at = (spread(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            parts.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[at]]
        return cls(sizes, np.concatenate(parts) if parts else np.zeros(0, np.uint64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = spread(keys[left], level) % np.uint64(size)
            word, bit = (at >> np.uint64(6)).astype(np.int64) + base, at & np.uint64(63)
            here = self.words[word]
            hit = (here >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(here & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[word] + below)[hit]
            left, base = left[~hit], base + size // 64
        return out
