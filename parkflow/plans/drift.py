"""Which fields the producers send: names, types, and when each was first and last seen."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions import json_fields as jf

FOUND = "event_type string, field string, value_type string, files bigint, first_micros bigint, last_micros bigint"
TYPE_NAMES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def value_types(document: dict) -> set[tuple[str, str]]:
    """The paths of a document's values with their types: ``device.os``, ``items[]``, ``items[].name``."""
    found, todo = set(), list(document.items())
    while todo:
        path, value = todo.pop()
        found.add((path, TYPE_NAMES[type(value)]))
        if isinstance(value, dict):
            todo.extend((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            todo.extend((f"{path}[]", element) for element in value)
    return found


def count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Files per event type, field and value type in each batch, and per event type alone (no field)."""
    for batch in batches:
        seen: dict[tuple, list[int]] = {}
        for text, micros in zip(batch["document"], batch["micros"]):
            document = json.loads(text, parse_int=float)
            event_type = document.get("event_type")
            event_type = event_type if isinstance(event_type, str) else None
            for field in [(None, None), *value_types(document)]:
                entry = seen.setdefault((event_type, *field), [0, micros, micros])
                entry[:] = entry[0] + 1, min(entry[1], micros), max(entry[2], micros)
        yield pd.DataFrame([(*key, *entry) for key, entry in seen.items()],
                           columns=["event_type", "field", "value_type", "files", "first_micros", "last_micros"])


def payload_field_drift(lake: DataFrame) -> DataFrame:
    """Every JSON field of the lake's documents per event type, with its value types and first and last file.

    A field that a producer added starts late, a dropped one ends early, and a
    retyped one has a row for each type.  Only files that hold one JSON object
    count.  Each task sums up its files first, so the shuffle carries fields,
    not documents.
    """
    docs = lake.select("last_modified", jf.decode_body(F.col("body")).alias("_text")).withColumn("_doc", jf.parse_document(F.col("_text")))
    objects = docs.filter(jf.is_json_object(F.col("_text"), F.col("_doc"))).select(
        F.to_json("_doc").alias("document"), F.unix_micros("last_modified").alias("micros"))
    fields = objects.mapInPandas(count_fields, FOUND).groupBy("event_type", "field", "value_type").agg(
        F.sum("files").alias("files"), F.min("first_micros").alias("first"), F.max("last_micros").alias("last"))
    of_type = F.max(F.when(F.col("value_type").isNull(), F.col("files"))).over(Window.partitionBy("event_type"))
    return fields.withColumn("type_files", of_type).filter("value_type IS NOT NULL").select(
        "event_type", "field", "value_type", "files", "type_files",
        F.timestamp_micros("first").alias("first_seen"), F.timestamp_micros("last").alias("last_seen"))
