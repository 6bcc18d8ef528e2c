"""Cleans a document corpus in stages, each written to storage before the next one reads it.

Every stage takes (spark, docs, folder of input tables).  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkflow.llm import decontamination, language_id, line_dedup, simhash, source_mix
from parkflow.llm.queries import read
from parkflow.session import scratch_dir


#: Texts are rejected if no language is at least this likely.
MIN_LANGUAGE_SCORE = 0.5


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one struct ``doc``, so that no working column can clash with them."""
    return docs.select(*used, F.struct(*[F.col(c) for c in docs.columns if c not in used]).alias("doc"))


def unpacked(rows: DataFrame, docs: DataFrame, *more: Column) -> DataFrame:
    """The columns of ``docs`` again, from rows that began as ``packed(docs, ...)``."""
    inside = rows.schema["doc"].dataType.names
    return rows.select(*[F.col("doc")[c].alias(c) if c in inside else F.col(c) for c in docs.columns], *more)


def with_row_keys(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` with a unique number ``row``, stored so that every reader sees the same one.  Ids may be null or repeat."""
    path = scratch_dir(spark, "corpus-rows")
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def known_language(spark: SparkSession, docs: DataFrame, folder: str, min_score: float = MIN_LANGUAGE_SCORE) -> DataFrame:
    """Drop texts without letters and those in no language that the model recognises; fill in missing languages.

    A text is recognised if the likeliest language scores ``min_score`` or more.
    If no row names a language, there is nothing to judge by and all rows stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    found = language_id.identify_languages(packed(docs, "text", "lang"), model, lang="found", score="score")
    kept = found.where((F.col("found") != language_id.UNKNOWN) & (F.col("score") >= min_score))
    return unpacked(kept.withColumn("lang", F.coalesce("lang", "found")), docs)


def unshared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep a line that three or more documents share only in the last of them.  Texts may end up empty."""
    clean = line_dedup.drop_shared_lines(packed(docs, "doc_id", "text", "n_chars"))
    return unpacked(clean.withColumn("n_chars", F.length("text").cast("long")), docs)


def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or any if all ids are null."""
    rows = with_row_keys(spark, packed(docs, "doc_id", "text"))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = simhash.near_duplicates(rows.select("text", key.alias("key")), doc_id="key")
    others = groups.where("doc_id.row <> component_id.row").select("doc_id.row")
    return unpacked(rows.join(others, "row", "left_anti"), docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages cover a twentieth or more."""
    return unpacked(decontamination.decontaminate(packed(docs, "text"), read(spark, folder, "benchmark")), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies of each in ``copies``.

    The mix draws by a hash of the whole row, so the same rows always give the
    same copies.  Rows with equal hashes take their copies in any order.  If
    ``docs`` has a column ``copies``, the new one is called ``copies_taken``.
    """
    rows = with_row_keys(spark, packed(docs, "source", "text").withColumn("hash", F.xxhash64("source", "text", "doc")))
    place = lambda order: F.row_number().over(Window.partitionBy("hash").orderBy(order))
    mix = source_mix.mix_sources(rows.select("hash", "source", "text"), doc_id="hash").select(
        F.col("doc_id").alias("hash"), "copies").withColumn("place", place("copies"))
    taken = rows.select("hash", "row").withColumn("place", place("row")).join(mix.where("copies > 0"), ["hash", "place"])
    name = "copies_taken" if "copies" in docs.columns else "copies"
    return unpacked(rows.join(taken.select("row", "copies"), "row"), docs, F.col("copies").alias(name))


STAGES = [
    ("language ID", known_language),
    ("line dedup", unshared_lines),
    ("SimHash near-dedup", one_per_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
