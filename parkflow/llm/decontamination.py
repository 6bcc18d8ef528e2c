"""Removal of test-benchmark passages from training documents.

The words of all test items go into one generalised suffix automaton.  Each
document's words are streamed through it, and the automaton tracks the longest
stretch of an item that ends at the current word.  Where that stretch reaches
the window length, its words are contaminated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.llm.blocks import shard_blocks
from parkflow.session import checkpoint_dir

#: Everything but ASCII digits, letters and non-ASCII characters separates words; A-Z become a-z.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
FOUND = "struct<words: long, hits: long, mask: binary, items: array<string>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class SuffixAutomaton:
    """All stretches of words that occur in a set of items.

    State 0 is the empty stretch.  ``link`` leads to the longest shorter suffix
    that occurs in more places, and ``length`` is a state's longest stretch.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self.extend(last, word)
        #: Per state: items of which a whole window ends here, with the window's length.
        self.ending: dict[int, dict[str, int]] = {}
        for name, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                size = min(window, len(words))
                if i >= size:
                    self.ending.setdefault(self.suffix(state, size), {})[name] = size
        self.above = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.above[state] = state if state in self.ending else self.above[self.link[state]]

    def extend(self, last: int, word: bytes) -> int:
        """Append a word to the stretch of state ``last`` and return the longest state that ends with it."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is None:
            state = self.add({}, self.length[last] + 1)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = state
                last = self.link[last]
            if last < 0:
                self.link[state] = 0
                return state
            known = self.next[last][word]
            if self.length[known] == self.length[last] + 1:
                self.link[state] = known
                return state
        else:
            state = None
        copy = self.add(dict(self.next[known]), self.length[last] + 1)
        self.link[copy], self.link[known] = self.link[known], copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        if state is None:
            return copy
        self.link[state] = copy
        return state

    def add(self, following: dict[bytes, int], length: int) -> int:
        self.next.append(following)
        self.link.append(-1)
        self.length.append(length)
        return len(self.link) - 1

    def suffix(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of a state's stretch."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by occurring windows, and the items these come from."""
        following, link, length, above = self.next, self.link, self.length, self.above
        state = size = 0
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for i, word in enumerate(words, 1):
            step = following[state].get(word)
            while step is None and state:
                state = link[state]
                size = length[state]
                step = following[state].get(word)
            if step is None:
                continue
            state, size = step, size + 1
            at = above[state]
            if at > 0:
                longest = 0
                while at > 0:
                    for name, span in self.ending[at].items():
                        if span <= size:
                            items.add(name)
                            longest = max(longest, span)
                    at = above[link[at]]
                if longest:
                    spans.append((i - longest, i))
        return spans, items


def find_items(text: Column, before: Column, block: Broadcast, window: int) -> Column:
    """Scan texts for one block of items and add what is found to ``before``, the finds of earlier blocks."""

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = SuffixAutomaton([(r["item"], words_of(r["text"])) for r in block.value], window)
        for texts, earlier in batches:
            out = []
            for text, old in zip(texts.to_pylist(), earlier.to_pylist()):
                words = words_of(text)
                spans, items = automaton.scan(words)
                if not spans:
                    out.append(old or {"words": len(words), "hits": 0, "mask": None, "items": []})
                    continue
                hit = np.zeros(len(words), bool)
                if old and old["mask"]:
                    hit |= np.unpackbits(np.frombuffer(old["mask"], np.uint8), count=len(words)).astype(bool)
                for a, b in spans:
                    hit[a:b] = True
                out.append({"words": len(words), "hits": int(hit.sum()), "mask": np.packbits(hit).tobytes(),
                            "items": sorted(items.union(old["items"] if old else ()))})
            yield pa.array(out, pa.struct([("words", pa.int64()), ("hits", pa.int64()), ("mask", pa.binary()),
                                           ("items", pa.list_(pa.string()))]))

    return scan.asNondeterministic()(text.cast("binary"), before)


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 13, found: str = "found",
                       block_bytes: int = 4_000_000) -> DataFrame:
    """``docs`` with a struct ``found``: the text's words, its hit words, their bit mask, and the items found.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    with A-Z lower-cased.  A document word is hit when it lies in an occurrence
    of ``window`` consecutive words of an item, or of a whole item that is
    shorter.  Items without words match nothing, and a null item id counts as
    an empty one.  A null text has no words.  A column named like ``found`` is
    replaced.

    The items are sent to the executors in blocks of ``block_bytes`` of text,
    each with its own automaton; usually there is one.
    """
    checkpoint_dir(docs.sparkSession)
    listed = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                          F.col(item_text).cast("binary").alias("text")).dropna()
    out = docs.withColumn(found, F.lit(None).cast(FOUND))
    blocks = shard_blocks(listed.withColumn("bytes", F.octet_length("text")), "bytes", block_bytes)
    for number, block in enumerate(blocks):
        if number:
            out = out.checkpoint()
        sent = docs.sparkSession.sparkContext.broadcast(block)
        out = out.withColumn(found, find_items(F.col(text), F.col(found), sent, window))
    return out


def contaminated(found: str = "found", percent: int = 5) -> Column:
    """True where hit words make up at least ``percent`` percent of a text's words."""
    return (F.col(found)["hits"] > 0) & (100 * F.col(found)["hits"] >= percent * F.col(found)["words"])


def cut_spans(text: Column, found: Column, longest: int) -> Column:
    """The text without those runs of hit words that are longer than ``longest`` words.

    White space and punctuation around a removed run stay; a null text stays null.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, masks: pa.Array) -> pa.Array:
        out = []
        for text, mask in zip(texts.to_pylist(), masks.to_pylist()):
            if text and mask:
                plain = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
                edges = np.flatnonzero(np.diff(plain, prepend=False, append=False)).reshape(-1, 2)
                hit = np.unpackbits(np.frombuffer(mask, np.uint8), count=len(edges))
                runs = np.flatnonzero(np.diff(hit, prepend=0, append=0)).reshape(-1, 2)
                kept, end = [], 0
                for a, b in runs[runs[:, 1] - runs[:, 0] > longest]:
                    kept.append(text[end:edges[a, 0]])
                    end = edges[b - 1, 1]
                text = b"".join([*kept, text[end:]])
            out.append(text)
        return pa.array(out, pa.binary()).cast(pa.string())

    return cut(text.cast("binary"), found["mask"])


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 13, percent: int = 5,
                  longest: int | None = None) -> DataFrame:
    """``docs`` without the rows of which test items cover ``percent`` percent or more.

    With ``longest``, longer runs of hit words are also cut from the rows that
    stay.  The columns stay as they are.
    """
    found = find_contamination(docs, items, text, item_id, item_text, window, "_found").where(
        ~contaminated("_found", percent))
    if longest is not None:
        found = found.withColumn(text, cut_spans(F.col(text), F.col("_found"), longest))
    return found.drop("_found")
