"""Mixing of sources to target weights by repeating or leaving out documents.

A source's target size divided by its size is the number of copies that each of
its documents should get on average.  Pivotal rounding turns these fractions
into whole copies: it takes two documents with fractional copies and moves
words between them, at random and without changing their sum or anyone's
expected copies, until one of the two is whole.  Documents are rounded in many
small groups at once.  Each group leaves at most one fraction, and these meet
in further rounds of fewer groups until each source has at most one left, so a
source ends within one document of its target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.session import checkpoint_dir

GROUP = 512
ROUNDED = "source string, id long, size long, copies double, bucket long, draw double, open boolean"


def count_words(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len((t or b"").split()) for t in texts.to_pylist()], pa.int64())

    return count.asNondeterministic()(text.cast("binary"))


def share_targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float) -> dict[str | None, float]:
    """Split the total size by weight, with no source above ``most`` times its own size.

    What a capped source can't take is shared out again among the others.
    Sources without words or weight get 0.
    """
    left = {s for s, n in sizes.items() if n and weights[s] > 0}
    targets = dict.fromkeys(sizes, 0.0)
    total = float(sum(sizes.values()))
    while left:
        unit = total / sum(weights[s] for s in left)
        full = {s for s in left if unit * weights[s] > most * sizes[s]}
        for s in full or left:
            targets[s] = most * sizes[s] if full else unit * weights[s]
        if not full:
            break
        total -= sum(targets[s] for s in full)
        left -= full
    return targets


def round_group(sizes: np.ndarray, copies: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int]:
    """Whole copies for a group of documents, and the place of the one that stays fractional (or -1)."""
    whole = np.floor(copies + 1e-9)
    part = np.where(copies - whole < 1e-9, 0, copies - whole)
    held = -1
    for i in np.flatnonzero(part).tolist():
        if held < 0:
            held = i
            continue
        # Words move from one document to the other until either is whole.
        up = min((1 - part[held]) * sizes[held], part[i] * sizes[i])
        down = min(part[held] * sizes[held], (1 - part[i]) * sizes[i])
        moved = up if draws[i] * (up + down) < down else -down
        part[held] += moved / sizes[held]
        part[i] -= moved / sizes[i]
        for j in (held, i):
            if abs(part[j] - round(part[j])) < 1e-9:
                part[j] = round(part[j])
        held = next((j for j in (held, i) if 0 < part[j] < 1), -1)
    return whole + part, held


def round_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round a stream of rows sorted by source and bucket, group by group."""
    rest = None

    def rounded(table: pa.Table) -> Iterator[pa.RecordBatch]:
        source, bucket = table["source"].to_numpy(), table["bucket"].to_numpy()
        edges = np.flatnonzero(np.array([True, *((source[1:] != source[:-1]) | (bucket[1:] != bucket[:-1])), True]))
        copies, still = table["copies"].to_numpy().copy(), np.zeros(len(source), bool)
        for a, b in zip(edges, edges[1:]):
            copies[a:b], held = round_group(table["size"].to_numpy()[a:b], copies[a:b], table["draw"].to_numpy()[a:b])
            if held >= 0:
                still[a + held] = True
        out = table.set_column(3, "copies", pa.array(copies)).set_column(6, "open", pa.array(still))
        yield from out.combine_chunks().to_batches()

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        source, bucket = table["source"].to_numpy(), table["bucket"].to_numpy()
        other = np.flatnonzero((source != source[-1:]) | (bucket != bucket[-1:]))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield from rounded(table.slice(0, cut))
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield from rounded(rest)


def round_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Whole copies for rows (source, id, size, copies), by pivotal rounding in a tree of groups.

    Rows are dealt to groups by a hash of their id and taken largest first,
    so what is left over is small and the same rows always give the same copies, however they are partitioned.
    """
    ids = F.xxhash64(F.lit(seed), "source", "id", "size")
    groups = -(-docs.count() // GROUP)
    rows = docs.withColumns({"bucket": F.pmod(ids, F.lit(max(1, groups))),
                             "draw": F.pmod(F.xxhash64(ids), F.lit(1 << 52)) / float(1 << 52), "open": F.lit(True)})
    done, level = None, 0
    while True:
        rows = (rows.repartition("source", "bucket")
                .sortWithinPartitions("source", "bucket", F.desc("size"), "id", "draw")
                .mapInArrow(round_batches, ROUNDED).checkpoint())
        whole = rows.where("not open")
        done = whole if done is None else done.unionByName(whole)
        rows, level = rows.where("open"), level + 1
        if groups <= 1:
            break
        groups = -(-groups // GROUP)
        rows = rows.withColumns({"bucket": F.pmod("bucket", F.lit(groups)), "draw": F.pmod(
            F.xxhash64(ids, F.lit(level)), F.lit(1 << 52)) / float(1 << 52)})
    last = rows.withColumn("copies", F.floor("copies") + (F.col("draw") < F.col("copies") % 1).cast("int"))
    return done.unionByName(last).select("source", "id", "size", F.round("copies").cast("long").alias("copies"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, text: str = "text",
                doc_id: str = "doc_id", source: str = "source", most: float = 3.0, seed: int = 0) -> DataFrame:
    """One row (doc_id, source, size, source_size, target, copies) per row of ``docs``.

    Sources share the total number of words by weight, and no source gets more
    than ``most`` times its own size.  By default the sources weigh 1, 2, 3,
    1, 2, 3 and so on in code-point order, with a null source last.  Sources
    missing from ``weights`` get nothing.  Documents without words get no
    copies.  Equal rows are told apart only by chance, so copies of one id may
    differ between its rows.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(source).cast("string").alias("source"),
                        count_words(F.col(text)).alias("size")).checkpoint()
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights if weights is not None else {s: 1 + i % 3 for i, s in enumerate(order)}
    targets = share_targets(sizes, {s: weights.get(s, 0) for s in order}, most)
    table = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s], targets[s] / max(1, sizes[s])) for s in order],
        "source string, source_size long, target double, copies double")
    joined = sized.join(table.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    copies = round_copies(joined.where("size > 0").select("source", "id", "size", "copies"), seed)
    empty = joined.where("size = 0").select("source", "id", "size", F.lit(0).cast("long").alias("copies"))
    out = copies.unionByName(empty).join(table.drop("copies").withColumnRenamed("source", "of"),
                                         F.col("source").eqNullSafe(F.col("of")))
    return out.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "copies")
