"""Quality rules: plain limits on text statistics, and robust multivariate outliers.

Each text has a vector of transformed statistics.  For every language and
source, the centre and covariance of the most typical documents are estimated
(the minimum covariance determinant), and texts far from the centre by
Mahalanobis distance are rejected.  Odd texts cannot shift the estimate, even if
a third of the documents are copies of one, since only the most typical half
takes part in it.  Groups with few texts are measured by their language's
estimate, or by that of all documents.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from parkflow.session import checkpoint_dir

SPACES = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int) -> int:
    """Number of words in windows that occur twice or more in the text."""
    if len(words) <= window:
        return 0
    numbers = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    codes, most = ids[:len(ids) - window + 1], len(numbers)
    for i in range(1, window):
        if most * len(numbers) >= 2**63:
            codes = np.unique(codes, return_inverse=True)[1]
            most = len(codes)
        codes, most = codes * len(numbers) + ids[i:len(codes) + i], most * len(numbers)
    order = np.argsort(codes, kind="stable")
    same = np.flatnonzero(np.diff(codes[order]) == 0)
    marks = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    marks[starts] += 1
    marks[starts + window] -= 1
    return int((np.cumsum(marks) > 0).sum())


def text_counts(text: bytes, window: int) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, SPACES + CONTINUATION)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words, window))


def statistics(text: Column, window: int = 5) -> Column:
    """struct of word, character, symbol, repeated-line and repeated-word counts; all 0 for null."""

    @F.arrow_udf("struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([text_counts(t or b"", window) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], COUNTS)

    return measure.asNondeterministic()(text.cast("binary"))


#: Transformed statistics, each with a spread that is never held against a text.  Short texts vary more, so their
#: shares are drawn towards typical values, as if 200 ordinary words were added.
VECTOR = (
    ("log1p(n_words)", 1.0),
    ("(word_chars + 1000) / (n_words + 200)", 0.05),
    ("n_symbols / (word_chars + 1000)", 0.01),
    ("log1p(n_dup_lines)", 0.5),
    ("n_repeat_words / (n_words + 200)", 0.05),
)
P = len(VECTOR)
PARTS = 64
#: Median of the squared distance for normally distributed vectors of five entries.
MEDIAN_DISTANCE = 4.35


def squared_distance() -> Column:
    """Squared Mahalanobis distance of x0.. from ``centre`` under ``inverse``, a flattened matrix."""
    gap = [F.col(f"x{i}") - F.col("centre")[i] for i in range(P)]
    return sum(gap[i] * gap[j] * F.col("inverse")[i * P + j] for i in range(P) for j in range(P))


@F.arrow_udf(ArrayType(DoubleType()))
def invert(covariances: pa.Array) -> pa.Array:
    """Inverse of each flattened covariance, with the tolerated spread added."""
    matrices = np.array(covariances.to_pylist(), float).reshape(-1, P, P)
    allowed = np.diag([tolerance**2 for _, tolerance in VECTOR])
    return pa.array(np.linalg.inv(matrices + allowed).reshape(-1, P * P).tolist(), pa.list_(pa.float64()))


def beside(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows with one row per group.  Each group's rows are dealt to ``PARTS`` parts, so a large one is spread."""
    return rows.join(groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["group", "part"], how)


def typical_documents(rows: DataFrame, share: float, steps: int) -> DataFrame:
    """Centre and inverse covariance of the most typical documents per ``group``.

    Starts from medians and median deviations.  Every step measures all
    documents, takes the nearest ``share`` of each group, and estimates anew
    from these, which never raises the covariance's determinant.  Few documents
    say little about a covariance, so small groups take a larger share, and up
    to ``P`` + 1 documents all take part.
    """
    levels = [(2 * i + 1) / 82 for i in range(41)]
    found = rows.groupBy("group").agg(F.array(*[F.percentile_approx(f"x{i}", levels, F.lit(1000)) for i in range(P)]).alias("q"))
    found = found.withColumn("centre", F.transform("q", lambda q: q[20]))
    gaps = [F.transform(F.col("q")[i], lambda v: F.abs(v - F.col("centre")[i])) for i in range(P)]
    spread = [F.pow(1.48 * F.array_sort(gap)[20], F.lit(2)) for gap in gaps]
    matrix = F.array(*[spread[i] if i == j else F.lit(0.0) for i in range(P) for j in range(P)])
    found = found.select("group", "centre", invert(matrix).alias("inverse")).checkpoint()
    shares = [share + (1 - share) * i / 10 for i in range(11)]
    taken = F.least(F.lit(10), F.floor(10 * (P + 1) / F.count("*"))).cast("int")
    for _ in range(steps):
        measured = beside(rows, found).withColumn("distance", squared_distance())
        cuts = measured.groupBy("group").agg(F.percentile_approx("distance", shares, F.lit(1000)).alias("cuts"), taken.alias("taken"))
        near = beside(measured, cuts.select("group", F.col("cuts")[F.col("taken")].alias("cut"))).where("distance <= cut").groupBy("group").agg(
            F.array(*[F.avg(f"x{i}") for i in range(P)]).alias("centre"),
            F.array(*[F.covar_pop(f"x{i}", f"x{j}") for i in range(P) for j in range(P)]).alias("matrix"))
        found = near.select("group", "centre", invert("matrix").alias("inverse")).checkpoint()
    return found


def scope(level: Column) -> Column:
    """The documents that a group is measured by: its own (level 0), those of its language (1) or all (2)."""
    return F.struct(level.alias("level"), F.when(level < 2, F.col("group.lang")).alias("lang"),
                    F.when(level < 1, F.col("group.source")).alias("source"))


def choose_scopes(rows: DataFrame, least: int) -> DataFrame:
    """(group, scope): the narrowest scope with ``least`` rows or more, or else all documents."""
    sizes = rows.groupBy("group").agg(F.count("*").alias("own")).withColumn("of", F.struct("group.lang"))
    both = sizes.join(sizes.groupBy("of").agg(F.sum("own").alias("language")), "of")
    level = F.when(F.col("own") >= least, 0).when(F.col("language") >= least, 1).otherwise(2)
    return both.select("group", scope(level).alias("scope")).checkpoint()


def judge_quality(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", lang: str = "lang",
                  source: str = "source", share: float = 0.5, steps: int = 8, limit: float = 50.0,
                  least: int = 50) -> DataFrame:
    """One row per document: doc_id, the five counts, base_failed, distance and kept.

    ``base_failed`` marks texts with fewer than 10 words, or with more than 20
    percent of their words in repeated windows of five.  The others are kept
    unless their squared distance from the typical documents of their language
    and source exceeds ``limit``; a normally distributed vector exceeds 50
    about once in a billion.  Groups with fewer than ``least`` such texts are
    measured by the typical documents of their language, and if that has too few
    as well, by those of the whole corpus.  Only ``base_failed`` texts have a
    null distance.  A null language or source is a group of its own.  Repeated rows count each.
    """
    checkpoint_dir(docs.sparkSession)
    measured = docs.select(F.col(doc_id).alias("doc_id"), F.struct(F.col(lang).alias("lang"), F.col(source).alias("source")).alias("group"),
                           statistics(F.col(text)).alias("counts")).select("doc_id", "group", "counts.*").checkpoint()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = measured.withColumns({"base_failed": failed, **{f"x{i}": F.expr(e).cast("double") for i, (e, _) in enumerate(VECTOR)}})
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(PARTS)).cast("int"))
    passed = rows.where("not base_failed")
    chosen = choose_scopes(passed, least)
    # A language's estimate also needs the documents of its large groups.
    members = (chosen.select("group", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("level"))
               .select("group", scope(F.col("level")).alias("scope")).join(chosen.select("scope").distinct(), "scope", "left_semi"))
    judged = beside(passed, members).drop("group").withColumnRenamed("scope", "group")
    typical = typical_documents(judged, share, steps)
    # The nearest documents vary less than all of them do, so distances are scaled to their expected median.
    scale = beside(judged, typical).groupBy("group").agg(
        F.greatest(F.lit(1.0), F.percentile_approx(squared_distance(), 0.5, F.lit(1000)) / MEDIAN_DISTANCE).alias("scale"))
    measures = chosen.join(typical.join(scale, "group").withColumnRenamed("group", "scope"), "scope").drop("scope")
    out = beside(rows, measures, "left").withColumn("distance", F.when(~F.col("base_failed"), squared_distance() / F.col("scale")))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)
    return out.select("doc_id", *COUNTS, "base_failed", "distance", kept.alias("kept"))
