"""Incremental maintenance: high-water marks, keyed merges and exactly-once file loads.

* ``after_mark`` keeps source rows newer than the target's latest mark; an
  empty or missing target takes everything.
* ``merge_rows`` is a keyed upsert: a source key replaces the whole target
  row, new keys are inserted, nothing is deleted.
* ``merge_into_partitions`` applies that upsert to a Parquet table
  partitioned by a date column, rewriting only the partitions it touches
  (including the old partition of a key whose date moved) from a staged copy.
* ``new_files`` and ``load_runs`` pick up each lake object exactly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parkflow.functions.time import hour_start, last_load_at_or_before, next_load_time, whole_minutes_between
from parkflow.session import path_exists as _exists
from parkflow.session import remove_scratch, run_together
from parkflow.sources.lake import TOPIC_FOLDERS, partition_value


def after_mark(source: DataFrame, target: DataFrame | None, source_col: str, target_col: str) -> DataFrame:
    """Rows of ``source`` whose ``source_col`` is strictly above ``max(target_col)``.

    The mark is an uncorrelated scalar subquery, so Spark evaluates it once
    and the comparison can reach the source scan.
    """
    if target is None:
        return source
    mark = target.select(F.max(target_col)).scalar()
    return source.filter(mark.isNull() | (F.col(source_col) > mark))


def merge_rows(target: DataFrame, source: DataFrame, key: str | list[str]) -> DataFrame:
    """Keyed upsert: source rows win, other target rows stay."""
    keys = [key] if isinstance(key, str) else key
    return target.join(source.select(*keys), keys, "left_anti").unionByName(source.select(*target.columns))


def keys_and_partitions(rows: DataFrame, key: str | list[str], partition: str) -> DataFrame:
    """Which keys, as 64-bit hashes, have rows in which partition."""
    keys = [key] if isinstance(key, str) else key
    return rows.select(F.xxhash64(*keys).alias("key_hash"), F.col(partition).alias("part")).distinct()


def index_keys(spark: SparkSession, path: str, rows: DataFrame, removed: DataFrame, key: str | list[str], partition: str) -> list:
    """Add ``rows`` to the key index of the table at ``path`` and return the partitions that a merge has to open.

    These are the partitions of ``rows`` and those that may hold one of their
    keys or of the ``removed`` ones.  The index lies in the table's folder
    ``_keys``, which readers of the table ignore.  Nothing is ever taken out of
    it, so a merge may stop at any point and be repeated; a key that has moved
    only costs a look into its old partition.
    """
    index = f"{path}/_keys"
    if not _exists(spark, index):
        stored = spark.read.schema(rows.schema).parquet(path) if _exists(spark, path) else rows.limit(0)
        keys_and_partitions(stored, key, partition).write.parquet(index)
    new = keys_and_partitions(rows, key, partition).persist()
    known = spark.read.schema(new.schema).parquet(index)
    keys = [key] if isinstance(key, str) else key
    wanted = new.select("key_hash").unionByName(removed.select(F.xxhash64(*keys).alias("key_hash")))
    old = known.join(wanted, "key_hash", "left_semi").distinct().persist()
    touched = [r.part for r in new.select("part").unionByName(old.select("part")).distinct().collect()]
    new.exceptAll(old).write.mode("append").parquet(index)
    new.unpersist()
    old.unpersist()
    return touched


def partition_folder(spark: SparkSession, path: str, partition: str, value: object) -> str:
    """The folder of one partition, named as Spark names it."""
    if value is None:
        return f"{path}/{partition}=__HIVE_DEFAULT_PARTITION__"
    escaped = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(str(value))
    return f"{path}/{partition}={escaped}"


def in_partitions(partition: str, values: list) -> Column:
    """Rows of the given partitions, the one without a value included."""
    return F.col(partition).isin([v for v in values if v is not None]) | (F.col(partition).isNull() & F.lit(None in values))


def overwrite_partitions(staged: DataFrame, path: str, partition: str) -> None:
    """Put complete new partitions in the place of those of the table at ``path``."""
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def point_readers(spark: SparkSession, table: str, folder: str, partition: str, values: list) -> None:
    """Let readers of the catalog table ``table`` find the given partitions under ``folder``; each switches in one step."""
    for value in values:
        literal = "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
        place = partition_folder(spark, folder, partition, value).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({partition} = {literal}) LOCATION '{place}'")
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition} = {literal}) SET LOCATION '{place}'")


def switch_partitions(spark: SparkSession, path: str, staged: DataFrame, partition: str, touched: list, table: str | None,
                      arrange: Callable[[DataFrame], DataFrame]) -> None:
    """Put the ``touched`` partitions, as staged in ``_next``, in the place of those of the table at ``path``.

    Meanwhile readers of the catalog table get the partitions from the staged copy.
    """
    staging = f"{path}/_next"
    if table is not None:
        point_readers(spark, table, staging, partition, touched)
    # An overwrite leaves partitions without new rows alone, so emptied ones get an empty file of their own.  They
    # come first: after a failure, rows are at worst missing until the merge is repeated, never in two places.
    left = {r[0] for r in staged.select(partition).distinct().collect()}
    nothing = spark.createDataFrame([], staged.drop(partition).schema)

    def empty(value: object) -> None:
        folder = partition_folder(spark, path, partition, value)
        if _exists(spark, folder):
            nothing.write.mode("overwrite").parquet(folder)

    run_together([partial(empty, value) for value in touched if value not in left])
    overwrite_partitions(arrange(staged), path, partition)
    if table is not None:
        point_readers(spark, table, path, partition, touched)


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, partition: str, touched: list,
                       arrange: Callable[[DataFrame], DataFrame] = lambda df: df, table: str | None = None) -> None:
    """Replace the ``touched`` partitions of the table at ``path`` by ``rows``, which may be read from the same table.

    The rows are first written to the table's folder ``_next``, which readers
    ignore.  If a run stops while the partitions are replaced, that copy stays
    and ``finish_replacement`` puts it in place.  ``arrange`` spreads the rows
    over the files to write.

    Whoever reads the folder itself may meet a partition that is just being
    written.  Readers of a catalog ``table`` over it do not: they get all old
    or all new rows of a partition.  A query that was already running may miss
    a file and fail; it never returns a part of the rows.
    """
    staging = f"{path}/_next"
    arrange(rows).write.mode("overwrite").partitionBy(partition).parquet(staging)
    # Which partitions are replaced, the emptied ones included, for a run that has to finish this.
    spark.createDataFrame([(v,) for v in touched], rows.select(partition).schema).write.mode("overwrite").parquet(f"{staging}/_touched")
    staged = spark.read.schema(rows.schema).parquet(staging).select(*rows.columns)
    switch_partitions(spark, path, staged, partition, touched, table, arrange)
    # The list goes first: without it, a copy that is only partly deleted is never put in place.
    remove_scratch(spark, f"{staging}/_touched")
    remove_scratch(spark, staging)


def finish_replacement(spark: SparkSession, path: str, schema: StructType, partition: str,
                       arrange: Callable[[DataFrame], DataFrame] = lambda df: df, table: str | None = None) -> None:
    """Complete a replacement of partitions that an earlier run was stopped in, if there is one."""
    staging = f"{path}/_next"
    if not _exists(spark, f"{staging}/_SUCCESS"):
        return  # nothing was staged, or not all of it: the table is as it was
    staged = spark.read.schema(schema).parquet(staging)
    place = staged.select(partition)
    if _exists(spark, f"{staging}/_touched/_SUCCESS"):
        touched = [r[0] for r in spark.read.schema(place.schema).parquet(f"{staging}/_touched").collect()]
    else:
        # Without the list, only partitions that have lost all their rows are taken from the copy.
        missing = place.subtract(spark.read.schema(schema).parquet(path).select(partition)).collect()
        touched = [r[0] for r in missing if _exists(spark, partition_folder(spark, path, partition, r[0]))]
        staged = staged.filter(in_partitions(partition, touched))
    if not touched:
        return
    switch_partitions(spark, path, staged, partition, touched, table, arrange)
    # An empty list and an empty copy take the place of those just used.
    spark.createDataFrame([], place.schema).write.mode("overwrite").parquet(f"{staging}/_touched")
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(staging)


def merge_into_partitions(spark: SparkSession, path: str, source: DataFrame, key: str | list[str], partition: str,
                          deletes: DataFrame | None = None, table: str | None = None) -> DataFrame:
    """Upsert ``source`` into the Parquet table at ``path`` partitioned by ``partition``.

    Keys listed in ``deletes`` are removed.  Only partitions that get a source
    row, or that may hold the old row of a source or deleted key, are opened and
    rewritten; an index of keys tells which.  ``table`` names the catalog table
    over the same folder, if others read it while merges run (see
    ``replace_partitions``).  Returns the table as read back.
    """
    created = not _exists(spark, path)
    finish_replacement(spark, path, source.schema, partition, table=table)
    keys = [key] if isinstance(key, str) else key
    removed = source.select(*keys)
    if deletes is not None:
        removed = removed.unionByName(deletes.select(*keys))
    touched = index_keys(spark, path, source, removed, key, partition)
    # Rebalancing clusters rows by partition and splits a partition that is large.
    if created:
        source.hint("rebalance", F.col(partition)).write.partitionBy(partition).mode("append").parquet(path)
        if table is not None:
            point_readers(spark, table, path, partition, touched)
        return spark.read.schema(source.schema).parquet(path)
    target = spark.read.schema(source.schema).parquet(path)
    in_touched = target.filter(in_partitions(partition, touched))
    merged = in_touched.join(removed, keys, "left_anti").select(*target.columns).unionByName(source.select(*target.columns))
    replace_partitions(spark, path, merged.hint("rebalance", F.col(partition)), partition, touched, table=table)
    return spark.read.schema(source.schema).parquet(path)


def folder_hour(key: Column) -> Column:
    """Start of the UTC hour named by an object key's year/month/day/hour folders."""
    y, m, d, h = (partition_value(key, n) for n in ("year", "month", "day", "hour"))
    return F.try_to_timestamp(
        F.format_string("%04d-%02d-%02d %02d:00:00", y, m, d, h), F.lit("yyyy-MM-dd HH:mm:ss")
    )


def load_runs(lake: DataFrame) -> DataFrame:
    """Which hourly run loads each topic object: the first hh:05 after it was written.

    Runs at every hh:05 pick up every object not loaded before, in any
    folder, so each object is loaded by exactly one run.
    """
    key = F.col("object_key")
    under_topic = F.substring_index(key, "/", 1).isin(*TOPIC_FOLDERS)
    objects = lake.filter(under_topic).select("object_key", "last_modified")
    loaded_at = next_load_time(F.col("last_modified"))
    return objects.select(
        "object_key",
        loaded_at.alias("loaded_at"),
        whole_minutes_between(folder_hour(key), loaded_at).alias("lag_minutes"),
    )


def new_files(objects: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Objects not recorded as loaded (anti join on the object key)."""
    if loaded is None:
        return objects
    return objects.join(loaded.select("object_key"), "object_key", "left_anti")


def backfill_hour(lake: DataFrame, prefix: str, date: dt.date, hour: int, cutoff: dt.datetime) -> DataFrame:
    """Objects of one folder that the runs before ``cutoff`` did not load yet."""
    from parkflow.sources.lake import hour_folder

    folder = hour_folder(prefix, date, hour)
    run = last_load_at_or_before(F.lit(cutoff).cast("timestamp"))
    return lake.filter(F.col("object_key").startswith(folder)).filter(F.col("last_modified") >= run).select(
        "object_key", "last_modified"
    )


def late_arrivals(bronze_rows: DataFrame) -> DataFrame:
    """Per event type and UTC day: rows, rows that missed their hour's regular load, worst lag."""
    regular = F.timestamp_micros(F.unix_micros(hour_start(F.col("event_timestamp"))) + F.lit(65 * 60_000_000))
    from parkflow.functions.time import utc_date

    return bronze_rows.groupBy("event_type", utc_date(F.col("event_timestamp")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("loaded_at") > regular, 1)).alias("late_rows"),
        F.max(whole_minutes_between(F.col("event_timestamp"), F.col("loaded_at"))).alias("max_lag_minutes"),
    )


def first_modified(files: DataFrame) -> dt.date | None:
    """Day of the oldest file; no earlier run can have loaded any of the files."""
    oldest = files.agg(F.min("last_modified")).first()[0]
    return None if oldest is None else oldest.date()


def record_loaded(spark: SparkSession, log_path: str, files: DataFrame) -> None:
    """Append loaded object keys with their load time to the loaded-files log."""
    files.select("object_key", "loaded_at").write.mode("append").parquet(log_path)


def loaded_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    return spark.read.parquet(log_path) if _exists(spark, log_path) else None

