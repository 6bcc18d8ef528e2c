"""A run-length compressed Burrows-Wheeler index that finds long repeats in a set of strings.

The transform of repetitive text has few runs of equal characters.  How far a
position matches another place of the text is stored only for the suffixes at
the ends of runs.  For all others it follows from the position before: its match
is one character shorter.  One pass from left to right therefore gives the
matching statistics of the whole text from the samples alone.
"""

from __future__ import annotations

import numpy as np


class RunIndex:
    """Samples (position, match length) at the ends of the transform's runs."""

    def __init__(self, strings: list[bytes]):
        self.ends = np.cumsum([len(s) + 1 for s in strings]) - 1
        text = np.ones(len(strings) + sum(map(len, strings)), np.int64)
        inside = np.ones(len(text), bool)
        inside[self.ends] = False
        text[inside] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 2
        self.size = len(text)
        order, ranks = self.sort_suffixes(text)
        before = np.where(order > 0, text[order - 1], -1)
        runs = np.flatnonzero(before[1:] != before[:-1])
        above, below = order[runs], order[runs + 1]
        lengths = self.common_prefixes(text, ranks, above, below)
        self.positions = np.concatenate([above, below])
        self.lengths = np.concatenate([lengths, lengths])

    @staticmethod
    def sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """Suffixes in order, and the ranks of all positions by their next 7, 14, 28... characters."""
        padded = np.append(text, np.zeros(7, np.int64))
        key = np.zeros(len(text), np.int64)
        for i in range(7):
            key = (key << 9) | padded[i:i + len(text)]
        # A suffix's rank is the place of the first suffix that is equal so far.  Only tied suffixes are sorted on.
        tied, rank = np.arange(len(text)), np.zeros(len(text), np.int32)
        group, depth, ranks = np.zeros(len(text), np.int64), 7, []
        while len(tied):
            order = np.argsort(key)
            tied, key, group = tied[order], key[order], group[order]
            place = np.arange(len(tied))
            fresh = np.append(True, key[1:] != key[:-1])
            start = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), place, 0))
            rank = rank.copy()
            rank[tied] = group + np.maximum.accumulate(np.where(fresh, place, 0)) - start
            ranks.append((depth, rank))
            tied = tied[~(fresh & np.append(fresh[1:], True))]
            group = rank[tied].astype(np.int64)
            after = tied + depth
            inside = after < len(text)
            key = group << 32
            key[inside] |= rank[after[inside]] + 1
            depth *= 2
        order = np.empty(len(text), np.int64)
        order[rank] = np.arange(len(text))
        return order, ranks

    @staticmethod
    def common_prefixes(text: np.ndarray, ranks: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the longest common prefixes of pairs of suffixes."""
        a, b, start = a.copy(), b.copy(), a
        for depth, rank in [*reversed(ranks), *[(1, text)] * 6]:
            inside = np.maximum(a, b) < len(text)
            same = np.zeros(len(a), bool)
            same[inside] = rank[a[inside]] == rank[b[inside]]
            a, b = a + depth * same, b + depth * same
        return a - start

    def matches(self) -> np.ndarray:
        """For every position, the length of its longest match elsewhere, within its own string."""
        reach = np.zeros(self.size, np.int64)
        np.maximum.at(reach, self.positions, self.positions + self.lengths)
        place = np.arange(self.size)
        end = self.ends[np.searchsorted(self.ends, place)]
        return np.minimum(np.maximum.accumulate(reach), end) - place
