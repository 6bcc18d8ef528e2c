"""Show schedule jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from parkflow.plans import schedule as Sch
from parkflow.plans.model import ParkModel
from parkflow.session import use_utc
from parkflow.sources.inputs import Inputs

DEFAULT_AS_OF = dt.datetime(2026, 7, 4, 20, 0, tzinfo=dt.timezone.utc)


def performances(spark: SparkSession, root: str) -> DataFrame:
    return Sch.performances(Inputs(spark, root).show_schedule)


def performance_cast(spark: SparkSession, root: str) -> DataFrame:
    return Sch.performance_cast(Inputs(spark, root).show_schedule)


def performance_characters(spark: SparkSession, root: str) -> DataFrame:
    return Sch.performance_characters(Inputs(spark, root).show_schedule)


def performance_status(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each performance's status at ``as_of``."""
    return Sch.performance_status(Inputs(spark, root).show_schedule, as_of)


def performances_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The performances table as CSV lines (header first), ordered by performance id."""
    use_utc(spark)
    perf = Sch.performances(Inputs(spark, root).show_schedule)
    return Sch.csv_lines(perf, ["performance_id"])


def schedule_venue_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of performances booked at the same park and venue at overlapping times."""
    return Sch.venue_overlaps(Sch.performances(Inputs(spark, root).show_schedule))


def show_queue_effect(spark: SparkSession, root: str) -> DataFrame:
    """Which shows draw guests out of the ride queues: entries and waits during each show and the hour before."""
    m = ParkModel(spark, root)
    return Sch.show_queue_effect(Sch.performances(m.inputs.show_schedule), m.stg_queue_entry)


# ---------------------------------------------------------------- independent SQL
# Independent statements of what the schedule jobs return, over the raw tables as views.

PERFORMANCES_SQL = """
SELECT performance_id, show_name, show_type AS type, park, venue, duration_mins, capacity,
       CASE WHEN show_type = 'parade' THEN float_count END AS float_count,
       scheduled_start AT TIME ZONE 'UTC' AS scheduled_start,
       scheduled_end AT TIME ZONE 'UTC' AS scheduled_end
FROM show_schedule
"""

PERFORMANCE_CAST_SQL = """
WITH members AS (
  SELECT performance_id, UNNEST(cast_members) AS m, generate_subscripts(cast_members, 1) AS pos
  FROM show_schedule
)
SELECT CAST(row_number() OVER (ORDER BY performance_id, pos) AS INTEGER) AS id, performance_id,
       m.cast_id AS cast_id, m.full_name AS full_name, m.role AS role
FROM members
"""

PERFORMANCE_CHARACTERS_SQL = """
WITH chars AS (
  SELECT performance_id, park, UNNEST(characters) AS character_name, generate_subscripts(characters, 1) AS pos
  FROM show_schedule
)
SELECT CAST(row_number() OVER (ORDER BY performance_id, pos) AS INTEGER) AS id, performance_id, park, character_name
FROM chars
"""

PERFORMANCE_STATUS_SQL = """
SELECT performance_id,
       CASE WHEN TIMESTAMPTZ '2026-07-04 20:00:00+00' < scheduled_start THEN 'scheduled'
            WHEN TIMESTAMPTZ '2026-07-04 20:00:00+00' < scheduled_end THEN 'in_progress'
            ELSE 'completed' END AS status
FROM show_schedule
"""

VENUE_OVERLAPS_SQL = """
SELECT a.park, a.venue, a.performance_id AS performance_id_a, b.performance_id AS performance_id_b,
       (epoch_us(least(a.scheduled_end, b.scheduled_end)) - epoch_us(greatest(a.scheduled_start, b.scheduled_start)))
         / 60000000.0 AS overlap_minutes
FROM show_schedule a JOIN show_schedule b
  ON a.park = b.park AND a.venue = b.venue AND a.performance_id < b.performance_id
 AND a.scheduled_start < b.scheduled_end AND b.scheduled_start < a.scheduled_end
WHERE a.scheduled_end > a.scheduled_start AND b.scheduled_end > b.scheduled_start
"""
