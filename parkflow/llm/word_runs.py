"""Detection of periodic runs: stretches of words that repeat a shorter stretch over and over.

The words of a batch of texts go into an enhanced suffix array: the suffixes in
order, their ranks, and the common prefixes of neighbours.  Suffixes that share
exactly ``depth`` words lie next to each other, in two parts that differ after
that.  If two suffixes from different parts start ``depth`` words apart, then the
shared words occur twice in a row, and the word after them breaks the period.
So only the smaller part is searched, by looking up the ranks of the places
``depth`` words before and after.  Each such square ends a run; moving it to the
left as long as the period holds gives the run's start.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_WORDS = 200_000
#: Suffixes looked up at a time.
CHUNK = 1 << 21
RUNS = "array<struct<start: long, length: long, period: long>>"


class SuffixArray:
    """The suffixes of several texts in one order; suffixes of different texts have nothing in common.

    ``levels[k]`` holds a number for each place that depends only on the text and
    its next 2**k words, and grows with their order.
    """

    def __init__(self, texts: list[list[bytes]]):
        # Every text ends with a mark of its own.  Codes of different texts do not overlap.
        codes: dict[bytes, int] = defaultdict(count(1).__next__)
        sizes = np.array([len(text) + 1 for text in texts])
        words = np.fromiter(map(codes.__getitem__, chain.from_iterable(chain(text, (b"",)) for text in texts)), np.int64, sizes.sum())
        words[np.cumsum(sizes) - 1] = 0
        self.size = len(words)
        key = np.repeat(np.arange(len(texts)), sizes) * (len(codes) + 1) + words
        tied, group = np.arange(self.size), np.zeros(self.size, np.int64)
        rank, depth = np.zeros(self.size, np.int32), 1
        self.levels: list[np.ndarray] = []
        while len(tied):
            order = np.argsort(key, kind="stable")
            tied, key, group = tied[order], key[order], group[order]
            place = np.arange(len(tied))
            fresh = np.append(True, key[1:] != key[:-1])
            # A suffix's rank is the place of the first suffix that is equal so far.
            first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), place, 0))
            rank = rank.copy()
            rank[tied] = group + np.maximum.accumulate(np.where(fresh, place, 0)) - first
            self.levels.append(rank)
            tied = tied[~(fresh & np.append(fresh[1:], True))]
            group = rank[tied].astype(np.int64)
            key = group << 32 | rank[tied + depth]
            depth *= 2
        self.rank = rank
        self.order = np.empty(self.size, np.int64)
        self.order[rank] = np.arange(self.size)

    def common_words(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words pairs of different suffixes have in common."""
        length = np.zeros(len(a), np.int64)
        for level, rank in reversed([*enumerate(self.levels)]):
            length += (rank[a + length] == rank[b + length]) * (1 << level)
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before the places a < b are the same."""
        length = np.zeros(len(a), np.int64)
        for level, rank in reversed([*enumerate(self.levels)]):
            at = a - length - (1 << level)
            length += ((at >= 0) & (rank[np.maximum(at, 0)] == rank[np.maximum(at, 0) + b - a])) * (1 << level)
        return length


def nearest_lower(values: np.ndarray, strict: bool) -> np.ndarray:
    """For every entry above 0, the closest earlier one that is lower (or, unless ``strict``, equal).  The first must be below 0."""
    before = np.maximum(np.arange(len(values)) - 1, 0)
    moving = np.flatnonzero(values > 0)
    while len(moving):
        at = before[moving]
        moving = moving[(values[at] >= values[moving]) if strict else (values[at] > values[moving])]
        # All entries between an entry and its candidate are too high, so the candidate's own candidate is next.
        before[moving] = before[before[moving]]
    return before


def find_squares(index: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Place and period of every stretch that occurs twice in a row and is not followed by its own first word."""
    shared = np.full(index.size + 1, -1)
    shared[1:-1] = index.common_words(index.order[:-1], index.order[1:])
    low = nearest_lower(shared, strict=True)
    high = index.size - nearest_lower(shared[::-1], strict=False)[::-1]
    split = np.flatnonzero(shared > 0)
    low, high, depth = low[split], high[split], shared[split]
    left = split - low <= high - split
    first, size = np.where(left, low, split), np.where(left, split - low, high - split)
    other, end = np.where(left, split, low), np.where(left, high, split)
    places, periods = [], []
    total = np.cumsum(size)
    for chunk in np.split(np.arange(len(split)), np.flatnonzero(np.diff(total // CHUNK)) + 1):
        node = np.repeat(chunk, size[chunk])
        within = np.arange(len(node)) - np.repeat(np.cumsum(size[chunk]) - size[chunk], size[chunk])
        place = index.order[first[node] + within]
        for step in (-depth[node], depth[node]):
            partner = place + step
            inside = np.flatnonzero((partner >= 0) & (partner < index.size))
            rank, own = index.rank[partner[inside]], node[inside]
            inside = inside[(rank >= other[own]) & (rank < end[own])]
            places.append(np.minimum(place, partner)[inside])
            periods.append(depth[node[inside]])
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[list[bytes]], min_words: int, min_copies: int) -> list[np.ndarray]:
    """Per text, the start, length and smallest period of every run, by start and period."""
    index = SuffixArray(texts)
    place, period = find_squares(index)
    start = place - index.common_before(place, place + period)
    length = place + 2 * period - start
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A run also has the multiples of its period; only the smallest counts.
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[:len(start)]
    runs = np.stack([start, length, period], 1)[smallest & (length >= np.maximum(min_words, min_copies * period))]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(runs[:, 0], begins)
    return [runs[a:b] - [begin, 0, 0] for a, b, begin in zip(bounds, bounds[1:], begins)]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that only repeat what a run began with."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([word for word, over in zip(words, np.cumsum(change).tolist()) if not over])


def word_groups(texts: Iterable[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The texts' words, in lists of about ``BATCH_WORDS`` words; a longer text has a list of its own."""
    group, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if group and size + len(words) > BATCH_WORDS:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def search_texts(texts: Iterable[bytes | None], min_words: int, min_copies: int) -> Iterator[pa.Array]:
    """Runs and collapsed text of every text, in order.

    Texts are read and results handed on one group at a time, so that memory does not depend on how many there are.
    """
    for group in word_groups(texts):
        found = find_runs(group, min_words, min_copies)
        kept = [collapse(words, own) if len(own) else b" ".join(words) for words, own in zip(group, found)]
        ends = pa.array(np.cumsum([0, *map(len, found)], dtype=np.int32))
        parts = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], ["start", "length", "period"])
        yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, parts), pa.array(kept, pa.binary())], ["runs", "collapsed"])


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed",
                  min_words: int = 6, min_copies: int = 4) -> DataFrame:
    """``docs`` with the periodic runs of each text and the text without the repetitions.

    Words are separated by white space and numbered from 0.  A run is a longest
    stretch with a smallest period q, in which words q apart are the same.  It
    counts if it has at least ``min_words`` words and ``min_copies`` times its
    period.  ``runs`` lists start, length and period, by start and period.
    ``collapsed`` keeps the first q words of each run and joins the words by
    single spaces.

    Null and blank texts have no runs and an empty ``collapsed``.  Texts are
    judged one by one, so ids and repeated rows do not matter.  Columns named
    like the results are replaced.
    """

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: binary>")
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield from search_texts((text.as_py() for text in column), min_words, min_copies)

    cleaned = docs.select("*", search.asNondeterministic()(F.col(text).cast("binary")).alias("_found"))
    return cleaned.withColumns({runs: F.col("_found.runs"), collapsed: F.col("_found.collapsed").cast("string")}).drop("_found")
