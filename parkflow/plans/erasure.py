"""Erasing guests on request from a warehouse and the joined lake it was built from.

Tables are cleaned from the last layer back to the lake: event headers are
found by the raw rows, and a run that was stopped finds in the remaining tables
what is left to do.  Only partitions that hold a row of such a guest are
written again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parkflow.functions import json_fields as jf
from parkflow.plans.compaction import STORED, one_file_per_part, stored_lake
from parkflow.plans.incremental import finish_replacement, in_partitions, replace_partitions
from parkflow.plans.specs import BRONZE_SPECS
from parkflow.plans.warehouse import FACT_SOURCES, SILVER_MODELS, Warehouse, finish_guests, replace_guests
from parkflow.session import path_exists, run_together

RAW_TABLES = [s.table for s in BRONZE_SPECS if any(f.column == "guest_id" for f in s.fields)]
SILVER_TABLES = [t for t, (sources, _, _) in SILVER_MODELS.items() if sources[0] in RAW_TABLES]


def names_guest(ids: Sequence[str]) -> Column:
    """Lake objects whose guest is one of ``ids``, or whose body holds one in double quotes anywhere.

    The second test finds guests in broken documents and inside arrays, the
    first one ids that are sent as numbers or with escaped characters.
    """
    text = jf.decode_body(F.col("body"))
    guest = F.try_variant_get(jf.parse_document(text), "$.guest_id", "variant")
    sent = jf.convert(guest, F.schema_of_variant(guest), "text")
    # An id written as a plain string is found by its quotes; only other documents need to be parsed.
    unusual = F.contains(text, F.lit("\\")) | text.rlike(r'"guest_id"\s*:\s*[^"\s]')
    quoted = [F.contains(text, F.lit(f'"{i}"')) for i in ids]
    return F.coalesce(F.when(unusual, sent.isin(list(ids))), F.lit(False)) | reduce(Column.__or__, quoted, F.lit(False))


def erase_rows(table: DataFrame, path: str, partition: str, doomed: Column, arrange=lambda df: df,
               listed: str | None = None) -> tuple[int, int]:
    """Delete the ``doomed`` rows of the stored ``table``; returns how many rows it had, and how many went."""
    spark = table.sparkSession
    counts = table.groupBy(partition).agg(F.count("*").alias("n"), F.count_if(doomed).alias("gone")).collect()
    touched = [r[partition] for r in counts if r.gone]
    if touched:
        left = table.filter(in_partitions(partition, touched) & ~F.coalesce(doomed, F.lit(False)))
        replace_partitions(spark, path, left, partition, touched, arrange, table=listed)
    return sum(r.n for r in counts), sum(r.gone for r in counts)


def erase_events(spark: SparkSession, wh: Warehouse, name: str, layer: str, partition: str, doomed: Column) -> tuple[int, int]:
    path = wh.path(layer, name)
    if not path_exists(spark, path):
        return 0, 0
    finish_replacement(spark, path, wh.schemas[name], partition, table=wh.listed(layer, name))
    wh.forget(name)
    counts = erase_rows(wh.table(name), path, partition, doomed, listed=wh.listed(layer, name))
    wh.forget(name)
    return counts


def erase_headers(spark: SparkSession, wh: Warehouse, guest: Column) -> None:
    """Drop the events of the guests from the event headers."""
    events = [wh.table(t).filter(guest).select("event_id") for t in RAW_TABLES]
    erased = events[0]
    for more in events[1:]:
        erased = erased.unionByName(more)
    path = wh.path("gold", "event_header")
    if not path_exists(spark, path):
        return
    finish_replacement(spark, path, wh.schemas["event_header"], "load_date", table=wh.listed("gold", "event_header"))
    wh.forget("event_header")
    headers = wh.table("event_header")
    touched = [r.load_date for r in headers.join(erased, "event_id", "left_semi").select("load_date").distinct().collect()]
    if touched:
        left = headers.filter(in_partitions("load_date", touched)).join(erased, "event_id", "left_anti").select(*headers.columns)
        replace_partitions(spark, path, left, "load_date", touched, table=wh.listed("gold", "event_header"))
        wh.forget("event_header")


def erase_guests(spark: SparkSession, wh: Warehouse, lake_path: str, ids: Sequence[str]) -> DataFrame:
    """Erase the guests ``ids`` everywhere; returns each table's rows before, and how many were erased.

    Ids are compared exactly, and unknown ones erase nothing.  ``lake_path`` is
    a lake joined by ``compact_lake``; rebuilding from it brings none of the
    guests back.
    """
    guest, counts = F.coalesce(F.col("guest_id").isin(list(ids)), F.lit(False)), {}
    for name in RAW_TABLES:
        path = wh.path("raw", name)
        if path_exists(spark, path):
            finish_replacement(spark, path, wh.schemas[name], "load_date", table=wh.listed("raw", name))
    erase_headers(spark, wh, guest)
    for layer, partition, names in (("gold", "date_id", list(FACT_SOURCES)), ("core", "event_date", SILVER_TABLES)):
        erased = run_together([partial(erase_events, spark, wh, name, layer, partition, guest) for name in names])
        counts |= dict(zip(names, erased))
    finish_guests(spark, wh)
    guests = wh.table("guests")
    row = guests.agg(F.count("*"), F.count_if(guest)).first()
    counts["guests"] = (row[0], row[1])
    if row[1]:
        replace_guests(spark, wh, guests.filter(~guest))
    erased = run_together([partial(erase_events, spark, wh, name, "raw", "load_date", guest) for name in RAW_TABLES])
    counts |= dict(zip(RAW_TABLES, erased))
    finish_replacement(spark, lake_path, StructType.fromDDL(STORED), "folder", one_file_per_part)
    counts["lake_objects"] = erase_rows(stored_lake(spark, lake_path), lake_path, "folder", names_guest(ids), one_file_per_part)
    return spark.createDataFrame([(name, *n) for name, n in counts.items()], "table_name string, rows_before bigint, rows_erased bigint")
