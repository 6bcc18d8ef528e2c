"""Filtering of pages by URL rules and by a list of blocked URLs.

The block list is held in a cascade of Bloom filters.  The first filter encodes
the listed keys.  The corpus has other keys that pass it by mistake; the second
filter encodes those, the third encodes the listed keys that pass the second,
and so on until no mistake is left.  As every key of the corpus takes part, the
cascade answers exactly for the whole corpus, in a few bits per key and without
a join.  Keys are split over shards by hash, and each shard has its own cascade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.llm.blocks import shard_blocks
from parkflow.llm.perfect_hash import spread
from parkflow.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARDS = "shard long, bytes long, levels binary, words binary"


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class Cascade:
    """Bloom filters (size, number of hashes) that take turns in holding listed keys and mistakes."""

    def __init__(self, levels: list[tuple[int, int]], words: np.ndarray):
        self.levels = levels
        self.words = words

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int, hashes: int) -> np.ndarray:
        """The bits of each key: one row per hash, from both halves of the key."""
        one, two = spread(keys[:, 0], level), spread(keys[:, 1], level) | np.uint64(1)
        return np.array([(one + np.uint64(i) * two) % np.uint64(size) for i in range(hashes)], np.int64)

    @classmethod
    def build(cls, listed: np.ndarray, others: np.ndarray) -> Cascade:
        """From 128-bit keys, as rows of two unsigned numbers."""
        levels, parts = [], []
        while len(listed):
            # The first filter lets about as many others through as there are listed keys, later ones half of them.
            hashes = 1 + (max(1, len(others) // len(listed)).bit_length() if not levels else 0)
            size = 64 * (1 + int(1.45 * hashes * len(listed)) // 64)
            bits = np.zeros(size, bool)
            bits[cls.places(listed, len(levels), size, hashes)] = True
            mistakes = others[bits[cls.places(others, len(levels), size, hashes)].all(axis=0)]
            levels.append((size, hashes))
            parts.append(np.packbits(bits, bitorder="little").view(np.uint64))
            listed, others = mistakes, listed
        return cls(levels, np.concatenate(parts) if parts else np.zeros(0, np.uint64))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for listed keys; exact for all keys that the cascade was built from."""
        listed, left, start = np.zeros(len(keys), bool), np.arange(len(keys)), 0
        for level, (size, hashes) in enumerate(self.levels):
            at = self.places(keys[left], level, size, hashes)
            bits = self.words[start + (at >> 6)] >> (at & 63).astype(np.uint64) & np.uint64(1)
            left, start = left[bits.all(axis=0)], start + size // 64
            listed[left] = level % 2 == 0
        return listed


def hashed_key(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key, F.lit(2)).alias("b")]


def build_cascades(listed: DataFrame, universe: DataFrame, shard_keys: int = 4_000_000) -> DataFrame:
    """One cascade per shard, from the listed keys and all keys of the corpus (a column ``key`` each)."""
    keys = (universe.select(*hashed_key(F.col("key")), F.lit(False).alias("listed"))
            .unionByName(listed.select(*hashed_key(F.col("key")), F.lit(True).alias("listed")))
            .groupBy("a", "b").agg(F.bool_or("listed").alias("listed")).checkpoint())
    shards = 1 + keys.count() // shard_keys

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        both = rows[["a", "b"]].to_numpy(np.int64).view(np.uint64)
        chosen = rows["listed"].to_numpy(bool)
        cascade = Cascade.build(both[chosen], both[~chosen])
        blobs = [np.array(cascade.levels, np.int64).tobytes(), cascade.words.tobytes()]
        return pd.DataFrame([[rows["shard"].iloc[0], sum(map(len, blobs)), *blobs]], columns=["shard", "bytes", "levels", "words"])

    return (keys.withColumn("shard", F.pmod("a", F.lit(shards))).groupBy("shard").applyInPandas(build, SHARDS)
            .withColumn("shards", F.lit(shards)))


def is_listed(key: Column, block: Broadcast) -> Column:
    """Whether one of the block's cascades lists a key."""

    @F.arrow_udf("boolean")
    def probe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cascades = {r["shard"]: Cascade(np.frombuffer(r["levels"], np.int64).reshape(-1, 2).tolist(),
                                        np.frombuffer(r["words"], np.uint64)) for r in block.value}
        for a, b in batches:
            keys = np.column_stack([a.to_numpy(zero_copy_only=False), b.to_numpy(zero_copy_only=False)])
            shard, found = keys[:, 0] % (block.value[0]["shards"] if block.value else 1), np.zeros(len(keys), bool)
            for number, cascade in cascades.items():
                rows = np.flatnonzero(shard == number)
                found[rows] = cascade.contains(keys[rows].view(np.uint64))
            yield pa.array(found)

    return probe(*hashed_key(key))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], url: str = "url",
                block_bytes: int = 256_000_000) -> DataFrame:
    """``pages`` with columns host, path, rule and verdict ("allow" or "block").

    The longest rule that fits a URL decides.  Without one, a URL is blocked if
    its host and path, joined, are in column ``key`` of ``listed``.  Null URLs
    and those without :// have an empty host and path, which fit no rule.
    Repeated rows get equal verdicts; columns named like the new ones are
    replaced.
    """
    checkpoint_dir(pages.sparkSession)
    out = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "_listed": F.lit(False)})
    key = F.concat("host", "path")
    cascades = build_cascades(listed.select("key").dropna(), out.select(key.alias("key")))
    for number, block in enumerate(shard_blocks(cascades, "bytes", block_bytes)):
        if number:
            out = out.checkpoint()
        sent = pages.sparkSession.sparkContext.broadcast(block)
        out = out.withColumn("_listed", F.col("_listed") | is_listed(key, sent))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("_listed"), "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return out.withColumns({"rule": rule, "verdict": verdict}).drop("_listed")
