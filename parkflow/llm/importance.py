"""Importance resampling: draws the documents whose words look most like those of a target corpus.

Every run of words falls into one of a fixed number of buckets.  A bucket's gain
is the logarithm of how much more often the target uses it than the documents
do.  A document's weight is the mean gain of its runs.  Random noise is added
that makes taking the highest scores the same as drawing without replacement
with the weights as log probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.operators.sequence import with_sequence
from parkflow.session import checkpoint_dir

#: Runs of ASCII digits, lower-case letters and non-ASCII characters.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BATCH_BYTES = 2_000_000


def text_groups(texts: list[bytes | None], limit: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """The texts in lists of about ``limit`` bytes; a longer text has a list of its own."""
    group, size = [], 0
    for text in texts:
        text = text or b""
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def word_codes(text: bytes, longest: int) -> Iterator[tuple[int, ...]]:
    """For each word its place and the checksums of the runs of 1, 2... words that end with it."""
    codes: list[int] = []
    for match in WORD.finditer(text):
        word = match[0]
        codes = [crc32(word), *[crc32(b" " + word, code) for code in codes[:longest - 1]]]
        yield match.start(), *codes, *[0] * (longest - len(codes))


def find_features(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and the text and the bucket of every run of up to ``longest`` words.

    All texts are searched at once, joined by newlines, which no word contains.
    A run whose first and last word lie in different texts is left out.
    """
    found = np.fromiter(word_codes(b"\n".join(texts).lower(), longest), np.dtype((np.int64, longest + 1)))
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    owner = np.searchsorted(starts, found[:, 0], "right") - 1
    inside = [np.flatnonzero(owner[n:] == owner[:len(owner) - n]) + n for n in range(longest)]
    return (np.bincount(owner, minlength=len(texts)), np.concatenate([owner[at] for at in inside]),
            np.concatenate([found[at, n + 1] for n, at in enumerate(inside)]) % buckets)


def count_features(docs: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    """(bucket, n): how many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for group in text_groups(batch.column(0).to_pylist()):
                total += np.bincount(find_features(group, longest, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
    return found.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """1000 times the log ratio of the buckets' shares in the target and in the documents, each count raised by one."""

    def counts(table: DataFrame) -> np.ndarray:
        out = np.zeros(buckets, np.int64)
        for bucket, n in table.collect():  # one row per bucket at most
            out[bucket] = n
        return out

    own, wanted = counts(docs), counts(target)
    ratio = ((wanted + 1) * float(own.sum() + buckets)) / ((own + 1) * float(wanted.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(text: Column, gains: Broadcast, longest: int) -> Column:
    """struct<words, features, weight>: the text's words, its runs of words and their mean gain, rounded down."""

    @F.arrow_udf("struct<words: long, features: long, weight: long>")
    def mean_gain(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for group in text_groups(texts.to_pylist()):
            words, owner, bucket = find_features(group, longest, len(gains.value))
            features = np.bincount(owner, minlength=len(group))
            total = np.bincount(owner, gains.value[bucket], len(group)).astype(np.int64)
            parts.append(np.stack([words, features, total // np.maximum(features, 1)]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts, 1)], ["words", "features", "weight"])

    return mean_gain.asNondeterministic()(text.cast("binary"))


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a draw from the standard Gumbel distribution, rounded down; it depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id", target_text: str = "text",
             longest: int = 2, buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_features, weight, score and rank.

    Of the documents with at least ``min_words`` words, ``percent`` percent are
    drawn: those with the highest scores, ranked 1, 2, 3...  The others have no
    rank.  Equal scores go to the smaller id.  Features are all runs of up to
    ``longest`` words, with A-Z lower-cased.

    A null or empty text has no features and a weight of 0, and so has every
    text if the target is empty and the documents' words are spread evenly.
    Rows with a null id share their noise and come last among equal scores.
    Rows with equal ids are documents of their own.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    gains = bucket_gains(count_features(docs, text, longest, buckets), count_features(target, target_text, longest, buckets), buckets)
    weighed = docs.select(F.col(doc_id).alias("doc_id"), weigh(F.col(text), spark.sparkContext.broadcast(gains), longest).alias("w"))
    scored = weighed.select("doc_id", F.col("w.words").alias("n_words"), F.col("w.features").alias("n_features"), "w.weight",
                            (F.col("w.weight") + noise(F.col("doc_id"), seed)).alias("score")).checkpoint()
    enough = F.col("n_words") >= min_words
    drawn = percent * scored.where(enough).count() // 100
    ranked = with_sequence(scored.where(enough), [F.desc("score"), F.asc_nulls_last("doc_id"), "n_features", "weight"], "rank", kind="long")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
