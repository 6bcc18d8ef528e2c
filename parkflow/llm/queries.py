"""Corpus jobs: each takes (spark, folder of input tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm import (
    chat_format,
    decontamination,
    importance,
    language_id,
    line_dedup,
    quality_outliers,
    repeated_text,
    secret_scan,
    simhash,
    source_mix,
    word_runs,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> F.Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out()))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of benchmark items, how much, and of which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("found.items", ","), 256)
    return found.select("doc_id", F.col("found.words").alias("n_words"), F.col("found.hits").alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"), items.alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with sources weighing 1, 2, 3, 1, 2, 3 and so on takes."""
    mix = source_mix.mix_sources(read(spark, folder, "documents").select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents").select("doc_id", "text"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after removal of the lines that three or more documents share."""
    clean = line_dedup.drop_shared_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality_outliers.judge_quality(docs)


def chat_digests(messages: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the text to learn, as digests."""
    chats = chat_format.format_chats(messages)
    turns = chat_format.read_turns(F.col("formatted"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.withColumns({"turns": turns, "learned": chat_format.read_loss(F.col("segments"))})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removal of all bytes in passages of 400 bytes that occur twice or more.

    ``n_bytes`` is the size before the removal.  ``text`` is what remains; a
    character that was cut apart is replaced.
    """
    clean = repeated_text.drop_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return clean.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens; the digest covers the three most general kinds."""
    found = secret_scan.find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    general = ["assign", "access", "hex"]
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select("doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in general],
                        F.sha2(listed(of_kind(*general)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each text has, the one that repeats most often, and digests of all runs and of the text without them."""
    found = word_runs.collapse_runs(docs.select("doc_id", "text"))
    # Quotients of whole numbers this small are equal as doubles only if they are equal.
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those whose words are used like those of the benchmark."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    drawn = importance.resample(docs, read(spark, folder, "benchmark"), longest=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
