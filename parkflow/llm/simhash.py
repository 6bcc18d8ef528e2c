"""Near-duplicate detection with SimHash fingerprints.

A document's 64-bit fingerprint has a bit set where more than half of its
shingle hashes have it set.  Fingerprints that differ in few bits belong to
near-duplicates.  The search for them is exact: with the 64 bits cut into
blocks, two fingerprints within the radius agree on all but ``radius`` of the
blocks, so it is enough to compare those that share such a choice of blocks.
Inside a bucket, numpy compares tiles of fingerprints, sorted by their number
of set bits; tiles whose bit counts differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.llm.components import connect
from parkflow.session import checkpoint_dir

TILE = 1024


def simhash(text: bytes, shingle: int, seed: int = 42) -> int:
    """The fingerprint of one text; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))[1:]
    starts = [0, *(e + 1 for e in ends[:-shingle])]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])])
    votes = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for start in range(0, len(rows), 65536):
        votes += np.unpackbits(rows[start:start + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(rows)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text's word shingles, as a long.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle counts as one shingle; null or wordless texts give 0.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t or b"", shingle) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return hashed.asNondeterministic()(text.cast("binary"))


def block_masks(count: int, radius: int) -> list[int]:
    """Bit masks of all choices of blocks that two fingerprints within ``radius`` can agree on.

    The number of blocks grows with the number of fingerprints, so that a
    bucket's expected size stays small.
    """
    for blocks in range(radius + 1, 65):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
        masks = [sum(choice) for choice in combinations(parts, blocks - radius)]
        if min(m.bit_count() for m in masks) >= count.bit_length() - 4 or len(masks) > 200:
            break
    return masks


class Forest:
    """Union-find over the rows of one bucket, on whole arrays of pairs."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        found = self.parent[rows]
        while (above := self.parent[found]).tolist() != found.tolist():
            found = above
        self.parent[rows] = found
        return found

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.roots(left), self.roots(right)
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            self.parent[np.maximum(a, b)] = np.minimum(a, b)


def link_bucket(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket that are within the radius, at most one per fingerprint."""
    ones = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order]
    forest = Forest(len(prints))
    for i in range(0, len(prints), TILE):
        tile = prints[i:i + TILE]
        last = np.searchsorted(ones, ones[min(i + TILE, len(ones)) - 1] + radius, "right")
        for j in range(i, last, TILE):
            near = np.bitwise_count(tile[:, None] ^ prints[None, j:j + TILE]) <= radius
            left, right = np.nonzero(near)
            apart = left + i < right + j
            forest.join(left[apart] + i, right[apart] + j)
    roots = forest.roots(np.arange(len(prints)))
    linked = roots != np.arange(len(prints))
    return prints[linked], prints[roots[linked]]


def link_batches(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of a stream of rows sorted by bucket; a bucket may span batches."""
    rest: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def links(done: list) -> pa.RecordBatch:
        choice, value, prints = (np.concatenate(c) for c in zip(*done))
        starts = np.flatnonzero(np.append(True, (choice[1:] != choice[:-1]) | (value[1:] != value[:-1])))
        ends = np.append(starts[1:], len(value))
        large = ends - starts > 1
        found = [link_bucket(prints[a:b], radius) for a, b in zip(starts[large], ends[large])]
        both = [np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64) for side in (zip(*found) if found else ((), ()))]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in both], ["a", "b"])

    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        choice, value = columns[:2]
        columns[2] = columns[2].view(np.uint64)
        if not len(value):
            continue
        same = np.flatnonzero((choice != choice[-1]) | (value != value[-1]))
        cut = same[-1] + 1 if len(same) else 0
        if cut or rest and (rest[-1][0][-1], rest[-1][1][-1]) != (choice[0], value[0]):
            yield links([*rest, tuple(c[:cut] for c in columns)])
            rest = []
        rest.append(tuple(c[cut:] for c in columns))
    if rest:
        yield links(rest)


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all that differ in ``radius`` bits or fewer.

    ``prints`` has one column ``print`` of distinct longs.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(prints.count(), radius)]
    buckets = prints.select(F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])), "print")
    return (buckets.select(F.col("pos").alias("choice"), F.col("col").alias("value"), "print")
            .repartition("choice", "value").sortWithinPartitions("choice", "value")
            .mapInArrow(lambda batches: link_batches(batches, radius), "a long, b long"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per row of ``docs``.

    Documents are linked when their fingerprints differ in ``radius`` bits or
    fewer; ``component_id`` is the smallest id that can be reached over links,
    the document's own included.  Equal fingerprints are linked, so all texts
    without words form one group (with others whose fingerprint is near 0).
    Rows with a null id keep a null id and join their group; a group of such
    rows alone has a null component.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("print")).checkpoint()
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = connect(near_links(first.select("print"), radius))
    named = first.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    lowest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    members = named.join(lowest, "root").select("print", "component_id")
    return prints.join(members, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
