"""Bronze loads of one topic's hour folder or of a whole lake, with per-table report.

A run takes one topic's hour folder, skips objects recorded as loaded, loads
each bronze table of the topic independently (appending rows, quarantining
rejects, recording every processed object) and reports per table.  A table
that fails does not stop the others; the run raises after reporting.

``load_lake`` does the same for all topics and hours at once: it parses every
new file once and counts what it finds while writing.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parkflow.plans import bronze as B
from parkflow.plans import incremental as I
from parkflow.plans.specs import BRONZE_BY_TABLE, BRONZE_SPECS, TOPIC_TABLES, BronzeSpec
from parkflow.session import remove_scratch, run_together, scratch_dir
from parkflow.sources.lake import hour_folder, resolve_hour


class LoadFailed(RuntimeError):
    """Raised after the report when at least one table failed to load."""


def load_topic_hour(spark: SparkSession, lake: DataFrame, warehouse: str, topic: str,
                    date: str | dt.date | None = None, hour: int | None = None,
                    as_of: dt.datetime | None = None, raise_on_failure: bool = True) -> DataFrame:
    """Load one topic hour folder into the bronze tables under ``warehouse``.

    Bronze tables are ``warehouse/raw/<table>``, rejects
    ``warehouse/raw/_rejects`` and the loaded-files log
    ``warehouse/raw/_loaded_files``.  Rows are stamped with the time of the
    run (``as_of``, by default now), so later merges take up backfilled files
    too.  Returns the report.
    """
    prefix, d, h = resolve_hour(topic, date, hour, as_of)
    loaded_at = as_of or dt.datetime.now(dt.timezone.utc)
    folder = lake.filter(F.col("object_key").startswith(hour_folder(prefix, d, h)))
    log_path = f"{warehouse}/raw/_loaded_files"
    fresh = I.new_files(folder, I.loaded_log(spark, log_path)).persist(StorageLevel.MEMORY_AND_DISK)
    since, rows = I.first_modified(fresh), []
    for table in TOPIC_TABLES[prefix]:
        spec = BRONZE_BY_TABLE[table]
        matched = folder.filter(B.route(spec)).count()
        try:
            checked = B.checked_objects(fresh, spec, F.lit(loaded_at).cast("timestamp")).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            good = B.loaded_rows(checked, spec)
            bad = B.rejected_rows(checked, spec)
            n_good = B.append_bronze(good, f"{warehouse}/raw/{table}", since)
            B.append_rejects(bad, f"{warehouse}/raw/_rejects")
            n_bad = bad.count()
            I.record_loaded(
                spark, log_path,
                checked.select("object_key", F.lit(loaded_at).cast("timestamp").alias("loaded_at")),
            )
            checked.unpersist()
            rows.append((table, matched, n_good, n_bad, "loaded"))
        except Exception as exc:  # one table's failure must not stop the others
            print(f"load of {table} failed: {exc}")
            rows.append((table, matched, 0, 0, "failed"))
    fresh.unpersist()
    return finish_report(spark, rows, raise_on_failure)


def finish_report(spark: SparkSession, rows: list[tuple], raise_on_failure: bool) -> DataFrame:
    """Show and return the report; raise if a table failed and the caller wants that."""
    report = spark.createDataFrame(
        rows, "table_name string, files_matched bigint, rows_loaded bigint, rows_rejected bigint, status string"
    )
    report.show(truncate=False)
    if raise_on_failure and any(r[4] == "failed" for r in rows):
        raise LoadFailed("at least one bronze table failed to load")
    return report


def load_lake(spark: SparkSession, lake: DataFrame, warehouse: str, raise_on_failure: bool = True) -> DataFrame:
    """Load every file of the lake that is not recorded as loaded into the bronze tables under ``warehouse``.

    Returns the report.  Files of a table that failed are not recorded, so the
    next load takes them again.
    """
    log_path, staging = f"{warehouse}/raw/_loaded_files", scratch_dir(spark, "lake-load")
    fresh = I.new_files(lake, I.loaded_log(spark, log_path))
    counts, good = Observation(), F.col("_reason").isNull()
    checked = B.all_bronze_rows(fresh)
    checked.observe(counts, *[F.count_if((F.col("target_table") == s.table) & found).alias(f"{s.table}_{name}")
                              for s in BRONZE_SPECS for name, found in (("good", good), ("bad", ~good))]).write.parquet(staging)
    found, batch = counts.get, spark.read.schema(checked.schema).parquet(staging)
    since = I.first_modified(fresh)

    def load(spec: BronzeSpec) -> tuple:
        n_good, n_bad = found[f"{spec.table}_good"], found[f"{spec.table}_bad"]
        try:
            added = B.append_bronze(B.split_bronze(batch, spec), f"{warehouse}/raw/{spec.table}", since) if n_good else 0
            return spec.table, n_good + n_bad, added, n_bad, "loaded"
        except Exception as exc:  # one table's failure must not stop the others
            print(f"load of {spec.table} failed: {exc}")
            return spec.table, n_good + n_bad, 0, 0, "failed"

    rows = run_together([lambda spec=spec: load(spec) for spec in BRONZE_SPECS])
    failed = F.col("target_table").isin([r[0] for r in rows if r[4] == "failed"])
    rejects = batch.filter(~good & ~failed).selectExpr("object_key", "target_table", "_reason AS reason", "_field AS field")
    B.append_rejects(rejects, f"{warehouse}/raw/_rejects")
    # A file may belong to several tables; it is done when none of them failed.
    done = batch.join(batch.filter(failed).select("object_key"), "object_key", "left_anti") if "failed" in [r[4] for r in rows] else batch
    I.record_loaded(spark, log_path, done.dropDuplicates(["object_key"]))
    remove_scratch(spark, staging)
    return finish_report(spark, rows, raise_on_failure)
