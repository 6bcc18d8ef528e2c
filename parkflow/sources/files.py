"""Reading and writing the flat files the platform exchanges: guest CSVs and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """CSV files as (file_name, line_no, line_text), one row per line, lines numbered from 1.

    Each file is read whole (compressed files are decompressed by Spark's
    codecs), so line numbers follow the file; a file is one guest batch of a
    few thousand lines, which bounds the size of one row.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("_text")
    )
    # A final newline ends the last line rather than starting an empty one.
    body = F.regexp_replace("_text", "\n\\z", "")
    lines = files.select("file_name", F.posexplode(F.split(body, "\n")).alias("_pos", "line_text"))
    return lines.select(
        "file_name",
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("line_text", "\r$", "").alias("line_text"),  # a CRLF ending is not part of the line
    )


def write_guests(guests: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or overwrite) loaded guest rows into the guest table, stamping ``created_at``."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be append or overwrite")
    guests.withColumn("created_at", F.current_timestamp()).write.mode(mode).parquet(path)


def export_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Write ``df`` as UTF-8 CSV with an upper-case header, rows in ``order``.

    A global sort range-partitions the rows, so the part files hold
    consecutive runs of the order and read back in order by file name.
    Null becomes an empty field; timestamps are ISO-8601 UTC.
    """
    renamed = df.select(*[F.col(c).alias(c.upper()) for c in df.columns])
    (
        renamed.orderBy(*[c.upper() for c in order])
        .write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss'Z'")
        .option("encoding", "UTF-8")
        .csv(path)
    )
