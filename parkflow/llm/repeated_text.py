"""Removal of long passages that occur more than once in a corpus.

Every string of ``length`` bytes has a characteristic part: the smallest hash
of any 32 bytes inside it.  Neighbouring strings mostly share it, so a text
falls into pieces of strings with one characteristic hash.  Equal strings have
equal hashes, so repeats are found among the pieces that share one:

* a piece that occurs twice as a whole is repeated from end to end;
* different pieces with the same hash, and pieces that may repeat inside
  themselves, go into a run-length compressed
  Burrows-Wheeler index, whose matching statistics show which parts repeat.

Only hashes are compared over the whole corpus; text is gathered for the second
kind of piece alone, and equal pieces are gathered once.

A passage that many documents hold in different surroundings gives many
different pieces with one hash.  These are cut again, into strings that have
their characteristic part at nearly the same place.  Such strings share most of
their bytes, and a hash of those splits the group.  If need be this goes on down
to single strings, so no index grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.llm.key_filter import key_filter
from parkflow.llm.run_index import RunIndex
from parkflow.session import scratch_dir

GRAM = 32
BATCH_BYTES = 300_000
#: Groups with more pieces are cut again before they are indexed.
MOST_PIECES = 1000
#: Rows of one hash are dealt to this many parts.
PARTS = 8
BYTE_HASHES = np.random.default_rng(400).integers(0, 2**64, 256, np.uint64)


def window_prints(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all 32 bytes in a row, and for each string of ``length`` bytes the smallest hash in it."""
    h = BYTE_HASHES[np.frombuffer(text, np.uint8)]
    for i, step in enumerate((1, 2, 4, 8, 16)):
        h = h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * i) + h[step:]
        h ^= h >> np.uint64(29)
    grams, width, span = h, length - GRAM + 1, 1
    while 2 * span <= width:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    return grams, np.minimum(h[:len(h) - width + span], h[width - span:])


def cut_pieces(text: bytes, length: int) -> list[tuple[int, int, int, int, bool]]:
    """Characteristic hash, hash of the whole, start, end and ``loops`` for each piece of a text.

    ``loops`` tells that the characteristic bytes occur twice in the piece; only
    then can one of its strings repeat inside the piece itself.
    """
    if len(text) < length:
        return []
    grams, prints = window_prints(text, length)
    starts = np.append(0, np.flatnonzero(prints[1:] != prints[:-1]) + 1)
    stops = np.append(starts[1:], len(prints)) + length - 1
    own, digest, count = prints[starts], xxhash.xxh3_64_intdigest, np.count_nonzero
    return [(p, digest(text[a:b]), a, b, count(grams[a:b - GRAM + 1] == q) > 1)
            for p, q, a, b in zip(own.tolist(), own, starts.tolist(), stops.tolist())]


def cut_strips(text: bytes, length: int, width: int) -> list[tuple[int, int, int, int, bool]]:
    """Like ``cut_pieces``, for a piece: strips of at most ``width`` strings each, with a hash of the bytes they share.

    A string belongs to a strip by the distance from its start to the first
    characteristic bytes in it.  Equal strings have equal distances, so they
    are in strips with equal hashes, and never in the same strip.
    """
    grams, prints = window_prints(text, length)
    own, place = np.flatnonzero(grams == prints[0]), np.arange(len(prints))
    mark = own[np.searchsorted(own, place)]
    strip = (mark - place) // width
    starts = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (strip[1:] != strip[:-1])))
    stops = np.append(starts[1:], len(prints)) + length - 1
    # All strings that a full strip can have contain these bytes, and so do those that are there.
    ends = mark[starts] - strip[starts] * width
    digest = xxhash.xxh3_64_intdigest
    return [(digest(text[e:e - width + 1 + length], seed=width), digest(text[a:b]), a, b, False)
            for e, a, b in zip(ends.tolist(), starts.tolist(), stops.tolist())]


def pieces(text: Column, length: int, width: int | None = None) -> Column:
    """A text's pieces, or with ``width`` a piece's strips, as an array of structs."""
    names, kinds = ["print", "whole", "start", "stop", "loops"], [np.uint64, np.uint64, np.int32, np.int32, bool]

    @F.arrow_udf("array<struct<print: long, whole: long, start: int, stop: int, loops: boolean>>")
    def cut(texts: pa.Array) -> pa.Array:
        found = [cut_strips(t, length, width) if width else cut_pieces(t or b"", length) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        columns = [np.array([p[i] for own in found for p in own], kind) for i, kind in enumerate(kinds)]
        columns = [c.view(np.int64) if c.dtype == np.uint64 else c for c in columns]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(c) for c in columns], names))

    return cut.asNondeterministic()(text.cast("binary"))


def repeats_in(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans that repeat among the parts of each characteristic hash.

    Rows are (print, k1, k2, start, part), sorted by print, and several prints
    share an index: their parts have no strings of ``length`` bytes in common.
    """

    def marked(rows: list[tuple]) -> pa.RecordBatch:
        index = RunIndex([r[4] for r in rows])
        found = np.flatnonzero(index.matches() >= length)
        owner = np.searchsorted(index.ends, found)
        edges = np.flatnonzero(np.append(True, (np.diff(found) > length) | (np.diff(owner) > 0)))[:len(found)]
        first, last = found[edges], found[np.append(edges[1:], len(found))[:len(edges)] - 1]
        owner, begins = owner[edges], np.append(0, index.ends + 1)
        column = lambda i, kind: np.array([r[i] for r in rows], kind)[owner]
        shift = column(3, np.int64) - begins[owner]
        return pa.RecordBatch.from_arrays(
            [pa.array(column(1, np.int64)), pa.array(column(2, np.int64)), pa.array((first + shift).astype(np.int32)),
             pa.array((last + shift + length).astype(np.int32))], ["k1", "k2", "start", "stop"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > BATCH_BYTES and row[0] != rows[-1][0]:
                yield marked(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[4])
    if rows:
        yield marked(rows)


def cut_spans(text: Column, spans: Column) -> Column:
    """struct<kept, bytes, removed, spans>: the bytes outside the spans, and counts."""

    @F.arrow_udf("struct<kept: binary, bytes: long, removed: long, spans: long>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), places.to_pylist()):
            text, kept, end, runs = text or b"", [], 0, 0
            for start, stop in sorted((p["start"], p["stop"]) for p in own or ()):
                if start > end or not runs:
                    kept.append(text[end:start])
                    runs += 1
                end = max(end, stop)
            kept = b"".join([*kept, text[end:]])
            out.append((kept, len(text), len(text) - len(kept), runs))
        columns = zip(*out) if out else [()] * 4
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
            ["kept", "bytes", "removed", "spans"])

    return cut.asNondeterministic()(text.cast("binary"), spans)


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table``, written to the shared checkpoint folder and read again."""
    path = scratch_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def find_repeats(keyed: DataFrame, length: int, width: int | None = None) -> DataFrame:
    """Repeated spans (k1, k2, start, stop) of texts (id, text, k1, k2, at).

    k1 and k2 are hashes of a document's text, and ``at`` is where the given
    text starts in it.  With ``width``, the texts are pieces to cut into strips.
    """
    places = stored(keyed.select("id", "k1", "k2", "at", F.explode(pieces(F.col("text"), length, width)).alias("p")).select(
        "id", "k1", "k2", "p.print", "p.whole", (F.col("at") + F.col("p.start")).alias("start"),
        (F.col("at") + F.col("p.stop")).alias("stop"), "p.loops"), "pieces")
    wholes = stored(places.groupBy("print", "whole").agg(
        F.count("*").alias("copies"), F.bool_or("loops").alias("loops"), F.min(F.struct("id", "k1", "k2", "start", "stop")).alias("first")), "piece-kinds")
    # One passage may have any number of copies and surroundings, so rows of one hash are dealt to several parts.
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    part_of = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int")
    copied = places.withColumn("part", part_of("id", "start")).join(
        wholes.where("copies > 1").select("print", "whole", parts), ["print", "whole", "part"])
    kinds = wholes.groupBy("print").agg(F.count("*").alias("kinds")).where("kinds > 1")
    # Of equal pieces only the first is read again, and only to compare it with other pieces of its hash.
    wanted = stored(
        wholes.withColumn("part", part_of("whole")).join(kinds.select("print", "kinds", parts), ["print", "part"], "left")
        .where("loops or kinds is not null").select("print", "first.*", (F.coalesce("kinds", F.lit(1)) > MOST_PIECES).alias("large"))
        .groupBy("k1", "k2").agg(F.collect_list(F.struct("id", "print", "start", "stop", "large")).alias("wanted")), "wanted-pieces")
    part = F.substring(F.col("text").cast("binary"), F.col("w.start") - F.col("at") + 1, F.col("w.stop") - F.col("w.start"))
    compared = stored(keyed.where(key_filter(wanted, "k1")(F.col("k1"))).join(wanted, ["k1", "k2"])
                      .withColumn("w", F.explode(F.filter("wanted", lambda w: w["id"].eqNullSafe(F.col("id")))))
                      .select("w.print", "w.large", "k1", "k2", "w.start", part.alias("part")), "compared-pieces")
    found = copied.select("k1", "k2", "start", "stop")
    large = compared.where("large") if width != 1 else compared.limit(0)
    if not large.isEmpty():
        again = large.select(F.col("start").alias("id"), "k1", "k2", F.col("start").alias("at"), F.col("part").alias("text"))
        found = found.unionByName(find_repeats(again, length, max(1, (width or length - GRAM + 1) // 8)))
        compared = compared.where("not large")
    marked = compared.select("print", "k1", "k2", "start", "part").repartition("print").sortWithinPartitions("print").mapInArrow(
        lambda batches: repeats_in(batches, length), "k1 long, k2 long, start int, stop int")
    return found.unionByName(marked)


def drop_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = 400) -> DataFrame:
    """One row per row of ``docs``: doc_id, kept (the text's remaining bytes), n_bytes, n_removed and n_spans.

    A byte goes if it lies in a string of ``length`` bytes of UTF-8 that also
    starts anywhere else in the corpus, in the same text included.  All
    occurrences go, the first too.  Matches never reach across texts.  Null and
    short texts keep all they have.  Repeated rows are copies of each other.
    ``kept`` is binary, since a repeat may begin or end inside a character.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(doc_id).alias("id"), body.alias("text"), F.xxhash64(body).alias("k1"),
                        F.xxhash64(F.lit(1), body).alias("k2"), F.lit(0).alias("at"))
    spans = stored(find_repeats(keyed, length).groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "repeated-spans")
    # Only texts with repeats are shuffled; the others stay where they are read.
    repeats = key_filter(spans, "k1")(F.col("k1"))
    both = keyed.where(repeats).join(spans, ["k1", "k2"], "left").unionByName(keyed.where(~repeats), allowMissingColumns=True)
    return both.withColumn("cut", cut_spans(F.col("text"), F.col("spans"))).select(
        F.col("id").alias("doc_id"), "cut.kept", F.col("cut.bytes").alias("n_bytes"),
        F.col("cut.removed").alias("n_removed"), F.col("cut.spans").alias("n_spans"))
