"""Sessionisation by inactivity gap, safe for very active keys.

A plain window over each key sorts all of a key's events in one task.  Here
the events are first split by (key, hour): sessions are cut inside each hour
with a window, and the per-hour pieces (at most a few per hour, since a cut
needs a gap longer than the threshold) are then chained per key by a second
window over those pieces.  The second level holds a bounded number of rows
per key and hour of data, however many events a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str, gap_minutes: int, tie: str, carry: str) -> DataFrame:
    """Sessions per ``key``: a new one starts when the gap to the previous event exceeds ``gap_minutes``.

    Returns ``key, session_start, session_end, event_count`` and ``first_<carry>``,
    the ``carry`` value of the session's earliest event (ties: smallest ``tie``).
    """
    gap = gap_minutes * 60_000_000
    e = events.select(
        key, ts, tie, carry, F.unix_micros(ts).alias("_t"), F.date_trunc("hour", ts).alias("_slot")
    )
    w1 = Window.partitionBy(key, "_slot").orderBy("_t", tie)
    e = e.withColumn("_cut", F.when(F.col("_t") - F.lag("_t").over(w1) > gap, 1).otherwise(0))
    e = e.withColumn("_local", F.sum("_cut").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.struct(F.col("_t"), F.col(tie))
    pieces = e.groupBy(key, "_slot", "_local").agg(
        F.min("_t").alias("_start"),
        F.max("_t").alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(first.alias("k"), F.col(carry).alias("v"))).alias("_first"),
    )
    w2 = Window.partitionBy(key).orderBy("_start", "_slot", "_local")
    pieces = pieces.withColumn("_cut", F.when(F.col("_start") - F.lag("_end").over(w2) > gap, 1).otherwise(0))
    pieces = pieces.withColumn("_sid", F.sum("_cut").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = pieces.groupBy(key, "_sid").agg(
        F.min("_start").alias("_s"),
        F.max("_end").alias("_e"),
        F.sum("_n").alias("event_count"),
        F.min("_first").alias("_f"),
    )
    return sessions.select(
        key,
        F.timestamp_micros("_s").alias("session_start"),
        F.timestamp_micros("_e").alias("session_end"),
        F.col("event_count").cast("bigint").alias("event_count"),
        F.col("_f.v").alias(f"first_{carry}"),
    )
