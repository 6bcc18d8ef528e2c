"""Removal of lines that many documents share.

One pass counts in how many documents each distinct line occurs.  The lines
that occur often enough go into a sharded minimal perfect hash, which indexes
compact arrays: a fingerprint, the document count and the last document of
each line.  Documents then look their lines up in these arrays, so no text is
shuffled and lines are not joined back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.llm.blocks import shard_blocks
from parkflow.llm.perfect_hash import PerfectHash
from parkflow.session import checkpoint_dir

BLANK = b" \t\n\r\x0b\f"
SHARDS = "shard long, bytes long, levels binary, words binary, prints binary, counts binary, lasts binary"
SHARD_COLUMNS = [c.split()[0] for c in SHARDS.split(", ")]
NO_ID = -(1 << 63)


def hash_lines(lines: list[bytes], min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the lines that are long enough, and a 128-bit hash of each one's trimmed, lower-cased text."""
    at, digests = [], []
    for i, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip(BLANK).lower()
            if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars):
                at.append(i)
                digests.append(xxhash.xxh3_128_digest(key))
    return np.array(at, np.int64), np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def distinct_lines(text: Column, min_chars: int) -> Column:
    """The hashes of a text's distinct long lines, as array<struct<a, b>>."""

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = [np.unique(hash_lines((t or b"").split(b"\n"), min_chars)[1], axis=0) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        both = np.concatenate([*found, np.zeros((0, 2), np.uint64)]).view(np.int64)
        parts = pa.StructArray.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(ends), parts)

    return hashes.asNondeterministic()(text.cast("binary"))


def shared_lines(docs: DataFrame, text: str, doc_id: str, min_chars: int, min_docs: int) -> DataFrame:
    """Hash, document count and largest id of every line found in ``min_docs`` documents or more."""
    lines = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
                        F.explode(distinct_lines(F.col(text), min_chars)).alias("line"))
    return (lines.groupBy(F.col("line.a").alias("a"), F.col("line.b").alias("b"))
            .agg(F.count("*").alias("docs"), F.max("id").alias("last")).where(F.col("docs") >= min_docs))


def index_lines(lines: DataFrame, shard_keys: int) -> DataFrame:
    """One row per shard: the perfect hash and its arrays.  Hashes spread evenly, so shards are alike in size.

    The first half of a line's hash places it and the second half is its
    fingerprint.  Of two lines with the same first half (one pair is likely
    only among billions) the first is indexed and the other stays in its texts.
    """
    shards = max(1, -(-lines.count() // shard_keys))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["a", "b"]).drop_duplicates("a")
        keys = rows["a"].to_numpy(np.int64).view(np.uint64)
        index = PerfectHash.build(keys)
        rows = rows.iloc[index.find(keys).argsort()]
        blobs = [np.array(index.sizes, np.int64).tobytes(), index.words.tobytes(),
                 *(rows[c].to_numpy(np.int64).tobytes() for c in ("b", "docs", "last"))]
        return pd.DataFrame([[rows["shard"].iloc[0], sum(map(len, blobs)), *blobs]], columns=SHARD_COLUMNS)

    return (lines.withColumn("shard", F.pmod("a", F.lit(shards)))
            .groupBy("shard").applyInPandas(build, SHARDS)
            .withColumn("shards", F.lit(shards)))


class LineIndex:
    """The shards of one block, ready for lookups."""

    def __init__(self, block: list):
        self.shards = block[0]["shards"] if block else 1
        self.arrays = {
            r["shard"]: (PerfectHash(np.frombuffer(r["levels"], np.int64).tolist(), np.frombuffer(r["words"], np.uint64)),
                         *(np.frombuffer(r[c], np.int64) for c in ("prints", "counts", "lasts"))) for r in block}

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document count and last document of each line; a count of 0 where the block has no such line."""
        counts, lasts = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        signed = hashes.view(np.int64)
        shard = signed[:, 0] % self.shards
        for number, (index, prints, docs, last) in self.arrays.items():
            rows = np.flatnonzero(shard == number)
            at = index.find(hashes[rows, 0])
            found = (at >= 0) & (prints[at] == signed[rows, 1])
            counts[rows[found]], lasts[rows[found]] = docs[at[found]], last[at[found]]
        return counts, lasts


def drop_lines(text: Column, doc_id: Column, min_chars: int, block: Broadcast) -> Column:
    """struct<text, lines, dropped>: the text without the block's lines, unless this is their last document."""

    @F.arrow_udf("struct<text: string, lines: long, dropped: long>")
    def probe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = LineIndex(block.value)
        for texts, ids in batches:
            lines = [(t or b"").split(b"\n") for t in texts.to_pylist()]
            hashed = [hash_lines(x, min_chars) for x in lines]
            own = np.repeat(ids.to_numpy(zero_copy_only=False), [len(at) for at, _ in hashed])
            counts, lasts = index.look_up(np.concatenate([np.zeros((0, 2), np.uint64), *(h for _, h in hashed)]))
            drop, start, kept, dropped = (counts > 0) & (lasts != own), 0, [], []
            for own_lines, (at, _) in zip(lines, hashed):
                gone = set(at[drop[start:start + len(at)]].tolist())
                start += len(at)
                dropped.append(len(gone))
                kept.append(b"\n".join([x for i, x in enumerate(own_lines) if i not in gone] if gone else own_lines))
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()).cast(pa.string()), pa.array([len(x) for x in lines], pa.int64()),
                 pa.array(dropped, pa.int64())], ["text", "lines", "dropped"])

    return probe.asNondeterministic()(text.cast("binary"), F.coalesce(doc_id.cast("long"), F.lit(NO_ID)))


def drop_shared_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = 20,
                      min_docs: int = 3, lines: str = "n_lines", dropped: str = "n_dropped",
                      shard_keys: int = 1_000_000, block_bytes: int = 256_000_000) -> DataFrame:
    """``docs`` with its texts cleaned of shared lines, and each text's line count and number of dropped lines.

    A text is split at newlines.  Lines count as equal when they agree without
    white space at their ends and without regard to the case of A-Z.  A line of
    at least ``min_chars`` characters found in at least ``min_docs`` rows is
    kept only in the row with the largest id that holds it.

    The index goes to the executors in blocks of ``block_bytes``; usually there
    is one.  Null and empty texts have one empty line and come back empty.  A
    null id ranks below all others.  Rows that share an id count as documents
    of their own and keep or lose a line together.  Columns named like
    ``lines`` or ``dropped`` are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    found = shared_lines(docs, text, doc_id, min_chars, min_docs).checkpoint()
    out = docs.withColumns({lines: F.lit(None).cast("long"), dropped: F.lit(0).cast("long")})
    for number, block in enumerate(shard_blocks(index_lines(found, shard_keys), "bytes", block_bytes)):
        if number:
            out = out.checkpoint()
        sent = docs.sparkSession.sparkContext.broadcast(block)
        out = out.withColumn("_cleaned", drop_lines(F.col(text), F.col(doc_id), min_chars, sent)).withColumns({
            text: F.col("_cleaned.text"), lines: F.coalesce(F.col(lines), F.col("_cleaned.lines")),
            dropped: F.col(dropped) + F.col("_cleaned.dropped")}).drop("_cleaned")
    return out
