"""The show schedule: nested performance records normalised into flat tables.

The parent table projects each performance's scalar fields; the cast and
character lists become child tables with one row per element.  Status is
derived at query time from an instant instead of being stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.functions.time import minutes_between
from parkflow.operators.sequence import with_sequence

PERFORMANCE_COLUMNS = [
    "performance_id", "show_name", "type", "park", "venue", "duration_mins", "capacity",
    "float_count", "scheduled_start", "scheduled_end",
]


def performances(schedule: DataFrame) -> DataFrame:
    """One row per performance; ``float_count`` is kept for parades only."""
    return schedule.select(
        "performance_id",
        "show_name",
        F.col("show_type").alias("type"),
        "park",
        "venue",
        "duration_mins",
        "capacity",
        F.when(F.col("show_type") == "parade", F.col("float_count")).cast("int").alias("float_count"),
        "scheduled_start",
        "scheduled_end",
    )


def performance_cast(schedule: DataFrame) -> DataFrame:
    """One row per cast member, ids in (performance_id, list position) order."""
    rows = schedule.select("performance_id", F.posexplode("cast_members").alias("pos", "m")).select(
        "performance_id", "pos", "m.cast_id", "m.full_name", "m.role"
    )
    numbered = with_sequence(rows, ["performance_id", "pos"], "id")
    return numbered.select("id", "performance_id", "cast_id", "full_name", "role")


def performance_characters(schedule: DataFrame) -> DataFrame:
    """One row per listed character (a repeated name gives a row each time)."""
    rows = schedule.select("performance_id", "park", F.posexplode("characters").alias("pos", "character_name"))
    numbered = with_sequence(rows, ["performance_id", "pos"], "id")
    return numbered.select("id", "performance_id", "park", "character_name")


def performance_status(schedule: DataFrame, as_of: dt.datetime) -> DataFrame:
    """scheduled before the start, in_progress before the end, completed after."""
    t = F.lit(as_of).cast("timestamp")
    status = (
        F.when(t < F.col("scheduled_start"), "scheduled")
        .when(t < F.col("scheduled_end"), "in_progress")
        .otherwise("completed")
    )
    return schedule.select("performance_id", status.alias("status"))


def csv_field(c: Column) -> Column:
    """A CSV field: quoted, with inner quotes doubled, when it holds a comma, quote or line break."""
    needs = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(c), F.lit(""))


def csv_lines(df: DataFrame, order: list[str]) -> DataFrame:
    """The rows of ``df`` as CSV lines with an upper-case header, in ``order``.

    Timestamps are written as ``YYYY-MM-DDTHH:MM:SSZ`` (UTC), integers in plain
    decimal, null as an empty field.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'")
        else:
            c = c.cast("string")
        fields.append(csv_field(c))
    body = df.select(*order, F.concat_ws(",", *fields).alias("line_text"))
    numbered = with_sequence(body, order, "line_no", start=2)
    header = ",".join(f.name.upper() for f in df.schema.fields)
    head = df.sparkSession.createDataFrame([(1, header)], "line_no int, line_text string")
    return head.unionByName(numbered.select("line_no", "line_text"))


def venue_overlaps(perf: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Pairs of performances at the same park and venue whose [start, end) overlap.

    An interval join without comparing all pairs of a venue: each
    performance is listed under every time bucket it touches, candidates must
    share (park, venue, bucket), and a pair is kept only in the bucket where
    the later of the two starts, so each overlapping pair appears once.
    """
    size = bucket_minutes * 60_000_000
    valid = perf.filter(F.col("scheduled_end") > F.col("scheduled_start")).select(
        "performance_id", "park", "venue", "scheduled_start", "scheduled_end"
    )
    first = F.floor(F.unix_micros("scheduled_start") / F.lit(size))
    last = F.floor((F.unix_micros("scheduled_end") - F.lit(1)) / F.lit(size))
    listed = valid.withColumn("bucket", F.explode(F.sequence(first, last)))
    a = listed.select(*[F.col(c).alias(f"a_{c}") for c in listed.columns])
    b = listed.select(*[F.col(c).alias(f"b_{c}") for c in listed.columns])
    later_start = F.greatest(F.col("a_scheduled_start"), F.col("b_scheduled_start"))
    pairs = a.join(
        b,
        (F.col("a_park") == F.col("b_park"))
        & (F.col("a_venue") == F.col("b_venue"))
        & (F.col("a_bucket") == F.col("b_bucket"))
        & (F.col("a_performance_id") < F.col("b_performance_id"))
        & (F.col("a_scheduled_start") < F.col("b_scheduled_end"))
        & (F.col("b_scheduled_start") < F.col("a_scheduled_end")),
        "inner",
    ).filter(F.floor(F.unix_micros(later_start) / F.lit(size)) == F.col("a_bucket"))
    return pairs.select(
        F.col("a_park").alias("park"),
        F.col("a_venue").alias("venue"),
        F.col("a_performance_id").alias("performance_id_a"),
        F.col("b_performance_id").alias("performance_id_b"),
        minutes_between(later_start, F.least(F.col("a_scheduled_end"), F.col("b_scheduled_end"))).alias("overlap_minutes"),
    )


def show_queue_effect(perf: DataFrame, queues: DataFrame, before_minutes: int = 60) -> DataFrame:
    """Ride queue entries and waits in the same park during each show, and in the time before it.

    Only an entry's park and time decide which performances it belongs to, so
    entries are first reduced to one row per park and instant.  Those rows meet
    the performances of their park and hour; every show then sums what its
    performances gathered, those without any entry included.
    """
    hour, lead = 3_600_000_000, before_minutes * 60_000_000
    show = ["park", "show_name", "type"]
    start, end, at = (F.unix_micros(c) for c in ("scheduled_start", "scheduled_end", "event_timestamp"))
    valid = perf.filter(F.col("scheduled_end") > F.col("scheduled_start")).select(*show, start.alias("start"), end.alias("end"))
    moments = queues.groupBy("park", at.alias("at")).agg(
        F.count(F.lit(1)).alias("entries"), F.count("wait_time_mins").alias("waits"), F.sum("wait_time_mins").alias("total"))
    hours = F.sequence(F.floor((F.col("start") - lead) / hour), F.floor((F.col("end") - 1) / hour))
    met = valid.withColumn("hour", F.explode(hours)).join(
        moments.withColumn("hour", F.floor(F.col("at") / hour)), ["park", "hour"]
    ).filter((F.col("at") >= F.col("start") - lead) & (F.col("at") < F.col("end")))
    phase = F.when(F.col("at") < F.col("start"), "before").otherwise("during")
    measures = ["entries", "waits", "total"]
    gathered = met.select(*show, phase.alias("phase"), *measures, F.lit(0).alias("performances"))
    shows = valid.select(*show, F.lit(1).alias("performances"))
    sums = gathered.unionByName(shows, allowMissingColumns=True).groupBy(*show).agg(
        F.sum("performances").alias("performances"),
        *[F.sum(F.when(F.col("phase") == p, F.col(m))).alias(f"{m}_{p}") for p in ("before", "during") for m in measures])
    return sums.select(
        *show, "performances",
        *[F.coalesce(f"entries_{p}", F.lit(0)).alias(f"entries_{p}") for p in ("before", "during")],
        *[(F.col(f"total_{p}") / F.col(f"waits_{p}")).alias(f"avg_wait_{p}") for p in ("before", "during")])
