"""Typed bronze loads from the lake, with rejects and a load report.

A bronze table takes the lake objects its spec routes to it, parses each body
once as UTF-8 JSON, reads the typed fields and keeps the whole document as
``raw_payload``.  An object that does not convert is not loaded; it goes to the
rejects with the first reason and field that failed.  Loaded plus rejected
always equals matched.

``loaded_at`` is the run time of the hourly load (at hh:05) that first sees an
object: the earliest hh:05:00 strictly after its ``last_modified``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions import json_fields as jf
from parkflow.functions.time import next_load_time_sql
from parkflow.operators.dedupe import latest_per_key
from parkflow.plans.specs import BRONZE_SPECS, BronzeSpec
from parkflow.session import path_exists as _exists
from parkflow.session import remove_scratch, scratch_dir
from parkflow.sources.lake import key_matches_sql

REJECT_COLUMNS = ["object_key", "target_table", "reason", "field"]
REPORT_COLUMNS = ["table_name", "files_matched", "rows_loaded", "rows_rejected", "status"]


def _kept(condition: Column, row_id: str) -> Column:
    """A filter on a check result that also tests the row id column.

    The id is non-deterministic (and never negative), so while a filter refers
    to it the projection computing the checks is neither pruned nor copied
    into a filter pushed below it: every document is parsed and checked once.
    """
    return condition & (F.col(row_id) >= 0)


def route(spec: BronzeSpec) -> Column:
    return F.expr(key_matches_sql("object_key", spec.prefix, spec.event_type))


def _parsed(objects: DataFrame, *extra: str) -> DataFrame:
    docs = objects.selectExpr("object_key", "last_modified", *extra, "make_valid_utf8(CAST(body AS STRING)) AS _text")
    docs = docs.selectExpr("*", f"{jf.PARSE_BOTH_SQL.format(text='_text')} AS _both")
    docs = docs.selectExpr("*", f"{jf.FIRST_OF_BOTH_SQL.format(text='_text', both='_both')} AS _doc")
    return docs.selectExpr("*", f"{jf.IS_OBJECT_SQL.format(text='_text', doc='_doc')} AS _is_object").drop("_both")


def checked_objects(lake: DataFrame, spec: BronzeSpec, loaded_at: Column | None = None) -> DataFrame:
    """Objects routed to ``spec`` with typed values, ``_reason`` and ``_field``."""
    docs = jf.with_fields(_parsed(lake.filter(route(spec))), "_doc", spec.fields, "_text")
    r, f = jf.first_failure_sql([x.column for x in spec.fields])
    load_time = loaded_at if loaded_at is not None else F.expr(next_load_time_sql("last_modified"))
    # raw_id is non-deterministic, which also keeps Catalyst from pushing the
    # reject filter below this projection and re-evaluating every check inside it.
    return docs.select(
        F.expr("monotonically_increasing_id()").alias("raw_id"),
        "object_key",
        "_doc",
        *[x.column for x in spec.fields],
        load_time.alias("loaded_at"),
        F.expr(f"CASE WHEN NOT _is_object THEN '{jf.UNPARSEABLE}' ELSE {r} END").alias("_reason"),
        F.expr(f"CASE WHEN _is_object THEN {f} END").alias("_field"),
    )


def loaded_rows(checked: DataFrame, spec: BronzeSpec) -> DataFrame:
    """The bronze rows of the checked objects that converted."""
    return checked.filter("_reason IS NULL AND raw_id >= 0").selectExpr(
        "raw_id",
        *[f"`{f.column}`" for f in spec.fields],
        "loaded_at",
        "object_key AS s3_file_name",
        "_doc AS raw_payload",
    )


def rejected_rows(checked: DataFrame, spec: BronzeSpec) -> DataFrame:
    return checked.filter("_reason IS NOT NULL AND raw_id >= 0").selectExpr(
        "object_key", f"'{spec.table}' AS target_table", "_reason AS reason", "_field AS field"
    )


def bronze_table(lake: DataFrame, spec: BronzeSpec, loaded_at: Column | None = None) -> DataFrame:
    """All loadable objects of one bronze table; one row per loaded object."""
    return loaded_rows(checked_objects(lake, spec, loaded_at), spec)


def classified_objects(lake: DataFrame, specs: tuple[BronzeSpec, ...] = BRONZE_SPECS) -> DataFrame:
    """Every routed object once, with its target table and reject reason.

    One scan and one parse serve all tables: the reason is a ``CASE`` on the
    target table rather than a union of per-table scans.
    """
    return all_bronze_rows(lake, specs).select(
        F.col("raw_id").alias("check_id"),
        "object_key",
        "target_table",
        F.col("_reason").alias("reason"),
        F.col("_field").alias("field"),
    )


def load_rejects(lake: DataFrame) -> DataFrame:
    """Every routed object that a bronze load could not load, with reason and field."""
    c = classified_objects(lake)
    return c.filter(_kept(F.col("reason").isNotNull(), "check_id")).select(*REJECT_COLUMNS)


def load_report(lake: DataFrame, tables: tuple[str, ...] | None = None) -> DataFrame:
    """What a load of the lake would report per bronze table, in one pass and without loading."""
    names = tables or tuple(s.table for s in BRONZE_SPECS)
    counts = (
        classified_objects(lake)
        .groupBy("target_table")
        .agg(
            F.count(F.lit(1)).alias("files_matched"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_loaded"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rows_rejected"),
        )
    )
    spark = lake.sparkSession
    all_tables = spark.createDataFrame([(n,) for n in names], "table_name string")
    return all_tables.join(counts.withColumnRenamed("target_table", "table_name"), "table_name", "left").select(
        "table_name",
        F.coalesce("files_matched", F.lit(0)).cast("bigint").alias("files_matched"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
        F.lit("loaded").alias("status"),
    )


def all_bronze_rows(lake: DataFrame, specs: tuple[BronzeSpec, ...] = BRONZE_SPECS) -> DataFrame:
    """Every routed object once, with all typed fields, its target table and reason.

    The shared form of the seven loads: a job that needs several bronze
    tables parses the lake once and splits this by ``target_table``.
    """
    # An object whose name matches several tables is loaded into each of them.
    targets = ", ".join(f"CASE WHEN {key_matches_sql('object_key', s.prefix, s.event_type)} THEN '{s.table}' END" for s in specs)
    base = lake.selectExpr("object_key", "last_modified", "body", f"explode(array_compact(array({targets}))) AS _target")
    all_fields = [f for spec in specs for f in spec.fields]
    docs = jf.with_fields(_parsed(base, "_target"), "_doc", all_fields, "_text")
    reasons, fields = [], []
    for spec in specs:
        r, f = jf.first_failure_sql([x.column for x in spec.fields])
        reasons.append(f"WHEN '{spec.table}' THEN {r}")
        fields.append(f"WHEN '{spec.table}' THEN {f}")
    reason = f"CASE WHEN NOT _is_object THEN '{jf.UNPARSEABLE}' ELSE CASE _target {' '.join(reasons)} END END"
    field = f"CASE WHEN _is_object THEN CASE _target {' '.join(fields)} END END"
    columns = list(dict.fromkeys(f.column for f in all_fields))
    return docs.selectExpr(
        "monotonically_increasing_id() AS raw_id",
        "object_key",
        "_target AS target_table",
        "_doc",
        *[f"`{c}`" for c in columns],
        f"{next_load_time_sql('last_modified')} AS loaded_at",
        f"{reason} AS _reason",
        f"{field} AS _field",
    )


def split_bronze(shared: DataFrame, spec: BronzeSpec) -> DataFrame:
    """One bronze table out of ``all_bronze_rows``; it has no raw payload if the shared rows have no documents."""
    rows = shared.filter(f"target_table = '{spec.table}' AND _reason IS NULL AND raw_id >= 0")
    return rows.select(
        "raw_id",
        *[f.column for f in spec.fields],
        "loaded_at",
        F.col("object_key").alias("s3_file_name"),
        *([F.col("_doc").alias("raw_payload")] if "_doc" in rows.columns else []),
    )


def event_rows(lake: DataFrame) -> DataFrame:
    """Event id, type, time, load time and file of every loaded bronze row, in one pass over the lake."""
    rows = all_bronze_rows(lake).filter("_reason IS NULL AND raw_id >= 0")
    types = F.create_map(*[F.lit(v) for s in BRONZE_SPECS for v in (s.table, s.event_type)])
    return rows.select("event_id", types[F.col("target_table")].alias("event_type"), "event_timestamp", "loaded_at",
                       F.col("object_key").alias("s3_file_name"))


def latest_headers(rows: DataFrame) -> DataFrame:
    """One row per event id: the latest load, then the greatest event type and file."""
    return latest_per_key(rows, "event_id", ["loaded_at", "event_type", "s3_file_name"])


def append_bronze(rows: DataFrame, path: str, since: dt.date | None = None) -> int:
    """Append bronze rows to a stored table partitioned by load date; returns how many.

    With ``since``, files that the table has loaded on that day or later are
    left out, so a run that stopped half-way can be repeated.

    ``raw_id`` goes on where the last load ended.  The rows are written to a
    staging folder first, where each has a fixed place, and a range of ids is
    reserved before the table gets them: a load that fails leaves a gap, and no
    id is given twice.

    Incremental readers select rows loaded after a mark; with the load date
    as partition column they prune every older partition instead of scanning
    the whole table.
    """
    spark, rows = rows.sparkSession, rows.withColumn("load_date", F.to_date("loaded_at"))
    exists, reserved = _exists(spark, path), f"{path}/_next_ids"
    stored = spark.read.schema(rows.schema).parquet(path) if exists else rows.limit(0)
    if exists and since is not None:
        loaded = stored.filter(F.col("load_date") >= F.lit(since)).select("s3_file_name")
        rows = rows.join(loaded, "s3_file_name", "left_anti").select(*rows.columns)
    if _exists(spark, reserved):
        start = spark.read.schema("next_id bigint").parquet(reserved).agg(F.max("next_id")).first()[0]
    else:
        start = stored.agg(F.coalesce(F.max("raw_id") + 1, F.lit(0))).first()[0]
    staging = scratch_dir(spark, "bronze-load")
    rows.write.parquet(staging)
    staged = spark.read.schema(rows.schema).parquet(staging).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = staged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    count = files.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    spark.createDataFrame([(start + count,)], "next_id bigint").coalesce(1).write.mode("append").parquet(reserved)
    # One row per staged file.
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = files.select("_file", (F.lit(start) + F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_first"))
    numbered = staged.join(firsts, "_file").withColumn("raw_id", F.col("_first") + F.col("_place"))
    numbered.select(*rows.columns).write.mode("append").partitionBy("load_date").parquet(path)
    remove_scratch(spark, staging)
    return count


def append_rejects(rejects: DataFrame, path: str) -> None:
    """Add rejects to the quarantine table, each object and table once."""
    keys = ["object_key", "target_table"]
    if _exists(rejects.sparkSession, path):
        known = rejects.sparkSession.read.schema(rejects.schema).parquet(path)
        rejects = rejects.join(known.select(*keys), keys, "left_anti").select(*rejects.columns)
    rejects.write.mode("append").parquet(path)
