"""Incremental-load jobs: high-water marks, merges, exactly-once file loads and backfills."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.plans import bronze as B
from parkflow.plans import hourly as H
from parkflow.plans import incremental as I
from parkflow.plans import silver as S
from parkflow.plans import warehouse as W
from parkflow.plans.catalog import SCHEMAS
from parkflow.plans.model import ParkModel
from parkflow.plans.specs import BRONZE_SPECS
from parkflow.session import scratch_dir, use_utc
from parkflow.sources.inputs import Inputs

# Default parameters of the parameterised jobs.
DEFAULT_CUTOFF = dt.datetime(2026, 7, 1, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_TOPIC_HOUR = ("arrivals", "2026-07-04", 17)
DEFAULT_BACKFILL = ("arrivals", dt.date(2026, 7, 4), 17, dt.datetime(2026, 7, 4, 18, 30, tzinfo=dt.timezone.utc))

BRONZE_QUEUE_COLUMNS = [
    "raw_id", "event_id", "guest_id", "park", "ride", "wait_time_mins", "event_timestamp", "loaded_at", "s3_file_name",
]


def _cut(c: dt.datetime):
    return F.lit(c).cast("timestamp")


def incremental_by_load_time(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Bronze queue rows a silver build must process after a build that saw loads up to ``cutoff``."""
    m = ParkModel(spark, root)
    bronze = m.bronze("raw_queue_entry").select(*BRONZE_QUEUE_COLUMNS)
    target = S.queue_entry(bronze.filter(F.col("loaded_at") <= _cut(cutoff)))
    return I.after_mark(bronze, target, "loaded_at", "loaded_at")


def incremental_by_event_time(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Silver queue rows loaded after the latest event time of a fact built up to ``cutoff``."""
    m = ParkModel(spark, root)
    silver = m.stg_queue_entry
    target = m.fact("fact_queue_entry").filter(F.col("loaded_at") <= _cut(cutoff))
    return I.after_mark(silver, target, "loaded_at", "event_timestamp")


def merge_upsert_replay(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Silver queue table built up to ``cutoff``, then upserted with the later loads."""
    m = ParkModel(spark, root)
    bronze = m.bronze("raw_queue_entry")
    target = S.queue_entry(bronze.filter(F.col("loaded_at") <= _cut(cutoff)))
    source = S.queue_entry(bronze.filter(F.col("loaded_at") > _cut(cutoff)))
    return I.merge_rows(target, source, "event_id")


def load_new_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """The run that loads each topic object exactly once, and how late it was."""
    use_utc(spark)
    return I.load_runs(Inputs(spark, root).lake_objects)


def backfill_lake_hour(spark: SparkSession, root: str, prefix: str = DEFAULT_BACKFILL[0],
                       date: dt.date = DEFAULT_BACKFILL[1], hour: int = DEFAULT_BACKFILL[2],
                       cutoff: dt.datetime = DEFAULT_BACKFILL[3]) -> DataFrame:
    """Objects of one past hour folder that arrived after the runs before ``cutoff``."""
    use_utc(spark)
    return I.backfill_hour(Inputs(spark, root).lake_objects, prefix, date, hour, cutoff)


def load_topic_hour(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC_HOUR[0],
                    date: str | None = DEFAULT_TOPIC_HOUR[1], hour: int | None = DEFAULT_TOPIC_HOUR[2]) -> DataFrame:
    """Load one topic hour folder into the bronze tables of a new warehouse and report per table."""
    use_utc(spark)
    return H.load_topic_hour(spark, Inputs(spark, root).lake_objects, scratch_dir(spark, "topic-hour"), topic, date, hour)


def warehouse_setup(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table of a new warehouse, with its dimensions, guests and show schedule filled.

    The job lists the warehouse in schemas of its own and drops them at the end.
    """
    prefix = f"setup_{uuid.uuid4().hex}_"
    try:
        return W.set_up(spark, root, scratch_dir(spark, "new-warehouse"), prefix)
    finally:
        for schema in SCHEMAS:
            spark.sql(f"DROP DATABASE IF EXISTS {prefix}{schema} CASCADE")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event type and day: loaded events that missed their hour's regular load, and the worst lag."""
    return I.late_arrivals(B.event_rows(ParkModel(spark, root).inputs.lake_objects))


# ---------------------------------------------------------------- independent SQL

LOAD_RUNS_SQL = """
WITH o AS (
  SELECT object_key, last_modified AT TIME ZONE 'UTC' AS lm,
         make_timestamp(TRY_CAST(regexp_extract(object_key, '/year=([0-9]+)/', 1) AS BIGINT),
                        TRY_CAST(regexp_extract(object_key, '/month=([0-9]+)/', 1) AS BIGINT),
                        TRY_CAST(regexp_extract(object_key, '/day=([0-9]+)/', 1) AS BIGINT),
                        TRY_CAST(regexp_extract(object_key, '/hour=([0-9]+)/', 1) AS BIGINT), 0, 0) AS folder
  FROM lake_objects
  WHERE split_part(object_key, '/', 1) IN ('arrivals', 'transactions')
),
r AS (
  SELECT *, CASE WHEN date_trunc('hour', lm) + INTERVAL 5 MINUTE > lm THEN date_trunc('hour', lm) + INTERVAL 5 MINUTE
                 ELSE date_trunc('hour', lm) + INTERVAL 65 MINUTE END AS loaded_at
  FROM o
)
SELECT object_key, loaded_at, CAST(floor((epoch_us(loaded_at) - epoch_us(folder)) / 60000000.0) AS BIGINT) AS lag_minutes
FROM r
"""

BACKFILL_HOUR_SQL = """
SELECT object_key, last_modified AT TIME ZONE 'UTC' AS last_modified
FROM lake_objects
WHERE starts_with(object_key, 'arrivals/year=2026/month=07/day=04/hour=17/')
  AND last_modified >= TIMESTAMPTZ '2026-07-04 18:05:00+00'
"""


FULL_RUN_TIME = dt.datetime(2027, 1, 1, 0, 5, tzinfo=dt.timezone.utc)


def incremental_hourly_run(spark: SparkSession, root: str, run_time: dt.datetime = FULL_RUN_TIME) -> DataFrame:
    """An hourly end-to-end run into a fresh warehouse, then the same run again.

    Returns each table's row count after the run and how many rows the retry
    added (always 0), with the number of failing data tests of the retry.
    """
    use_utc(spark)
    wh_root = scratch_dir(spark, "warehouse")
    W.run_hour(spark, root, wh_root, run_time)
    wh = W.Warehouse(spark, wh_root)
    names = list(W.SILVER_MODELS) + list(W.FACT_SOURCES) + [s.table for s in BRONZE_SPECS]
    first = {n: wh.table(n).count() for n in names}
    tests = W.run_hour(spark, root, wh_root, run_time)
    failing = tests.filter("failures > 0").count()
    rows = [(n, first[n], wh.table(n).count() - first[n], failing) for n in names]
    return spark.createDataFrame(rows, "table_name string, rows bigint, added_by_retry bigint, failing_tests bigint")
