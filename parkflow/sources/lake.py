"""Scans of the hour-partitioned event lake.

The lake holds one JSON document per object under
``{arrivals|transactions}/year=YYYY/month=MM/day=DD/hour=HH/{TYPE}_{id}.json``.
A lake is given to these functions as a DataFrame of objects with
``object_key, body, size_bytes, last_modified``: the same shape whether it is
a listing of files (``read_lake_files``) or a table of landed objects.  Key
predicates are plain string comparisons, which Spark pushes into the Parquet
scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.functions import json_fields as jf
from parkflow.session import path_exists

TOPIC_FOLDERS = ("arrivals", "transactions")


def file_name(key: Column) -> Column:
    """The part of an object key after its last ``/``."""
    return F.substring_index(key, "/", -1)


def key_matches_sql(key: str, prefix: str, event_type: str) -> str:
    """Routing by name only: under ``prefix/``, name holds the type and ends in ``.json``."""
    name = f"substring_index({key}, '/', -1)"
    return f"(startswith({key}, '{prefix}/') AND contains({name}, '{event_type}') AND endswith({name}, '.json'))"


def key_matches(key: Column, prefix: str, event_type: str) -> Column:
    """Column form of ``key_matches_sql`` for a key column."""
    name = file_name(key)
    return key.startswith(prefix + "/") & name.contains(event_type) & name.endswith(".json")


def hour_folder(prefix: str, date: dt.date, hour: int) -> str:
    return f"{prefix}/year={date.year:04d}/month={date.month:02d}/day={date.day:02d}/hour={hour:02d}/"


def resolve_hour(
    topic: str, date: str | dt.date | None, hour: int | None, as_of: dt.datetime | None
) -> tuple[str, dt.date, int]:
    """Validate the topic and fill date and hour from ``as_of`` (UTC) when either is missing."""
    prefix = (topic or "").lower()
    if prefix not in TOPIC_FOLDERS:
        raise ValueError(f"topic must be one of {TOPIC_FOLDERS}, got {topic!r}")
    if date is None or hour is None:
        now = as_of or dt.datetime.now(dt.timezone.utc)
        if now.tzinfo is not None:
            now = now.astimezone(dt.timezone.utc)
        return prefix, now.date(), now.hour
    if isinstance(date, str):
        date = dt.date.fromisoformat(date)
    hour = int(hour)
    if not 0 <= hour <= 23:
        raise ValueError(f"hour must be 0 to 23, got {hour}")
    return prefix, date, hour


def lake_scan_hour(
    lake: DataFrame,
    topic: str,
    date: str | dt.date | None = None,
    hour: int | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """The objects of one topic and one UTC hour folder (partition pruning by key prefix)."""
    prefix, d, h = resolve_hour(topic, date, hour, as_of)
    folder = hour_folder(prefix, d, h)
    return lake.filter(F.col("object_key").startswith(folder)).select("object_key", "size_bytes", "last_modified")


def partition_value(key: Column, name: str) -> Column:
    """Integer value of a ``name=`` folder in a key (``month=03`` gives 3)."""
    return F.regexp_extract(key, f"/{name}=([0-9]+)/", 1).try_cast("int")


def lake_scan_type(lake: DataFrame, prefix: str, event_type: str) -> DataFrame:
    """Objects of one event type, routed by file name, with their partition values."""
    key = F.col("object_key")
    return lake.filter(key_matches(key, prefix, event_type)).select(
        "object_key",
        partition_value(key, "year").alias("year"),
        partition_value(key, "month").alias("month"),
        partition_value(key, "day").alias("day"),
        partition_value(key, "hour").alias("hour"),
    )


def json_document_scan(lake: DataFrame) -> DataFrame:
    """Every object parsed as one (multi-line) JSON document, arrays left whole."""
    text = jf.decode_body(F.col("body"))
    docs = lake.select(
        "object_key",
        text.alias("_text"),
        jf.has_invalid_utf8(F.col("body")).alias("had_invalid_utf8"),
    ).withColumn("payload", jf.parse_document(F.col("_text")))
    return docs.select(
        "object_key",
        "payload",
        "had_invalid_utf8",
        jf.is_json_object(F.col("_text"), F.col("payload")).alias("is_object"),
        jf.json_top_level_type(F.col("_text"), F.col("payload")).alias("top_level_type"),
    )


def read_lake_files(spark: SparkSession, root: str, glob: str = "*.json", folder: str = "") -> DataFrame:
    """List real lake files under ``root`` as objects (key relative to ``root``).

    With ``folder``, such as an hour's folder from ``hour_folder``, only that
    part of the lake is listed.  A folder that does not exist holds no files.

    Uses the binary file source, which reads each file whole, so indented
    multi-line documents stay one document.
    """
    base = root.rstrip("/")
    place = f"{base}/{folder}".rstrip("/")
    if folder and not path_exists(spark, place):
        return spark.createDataFrame([], "object_key string, body binary, size_bytes bigint, last_modified timestamp")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(place)
    )
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _regex_escape(base.split("://")[-1]) + "/", "")
    return files.select(
        rel.alias("object_key"),
        F.col("content").alias("body"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )


def _regex_escape(s: str) -> str:
    import re

    return re.escape(s)
