"""Time helpers that do not depend on the session time zone.

Date and hour parts are computed from epoch microseconds, so the UTC date and
hour of an instant come out the same whatever ``spark.sql.session.timeZone``
is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
# Bronze loads run every hour at this many minutes past the hour.
LOAD_MINUTE = 5


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of an instant, 0 to 23."""
    micros = F.unix_micros(ts)
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def floor_minutes(ts: Column, minutes: int) -> Column:
    """Start of the UTC bucket of ``minutes`` holding an instant (buckets start at midnight)."""
    size = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def next_load_time(ts: Column) -> Column:
    """The earliest hh:05:00 strictly after an instant: the hourly load that picks it up."""
    micros = F.unix_micros(ts)
    slot = micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)) + F.lit(LOAD_MINUTE * MICROS_PER_MINUTE)
    return F.timestamp_micros(F.when(slot > micros, slot).otherwise(slot + F.lit(MICROS_PER_HOUR)))


def last_load_at_or_before(ts: Column) -> Column:
    """The latest hh:05:00 at or before an instant."""
    micros = F.unix_micros(ts)
    slot = micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)) + F.lit(LOAD_MINUTE * MICROS_PER_MINUTE)
    return F.timestamp_micros(F.when(slot <= micros, slot).otherwise(slot - F.lit(MICROS_PER_HOUR)))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down (negative when end is earlier)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` as a double."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_MINUTE))).cast("double")


def date_key(d: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def lake_hour_folder(prefix: Column, ts: Column) -> Column:
    """``prefix/year=YYYY/month=MM/day=DD/hour=HH`` for the UTC hour of an instant."""
    d = utc_date(ts)
    return F.concat(
        prefix,
        F.lit("/year="),
        F.lpad(F.year(d).cast("string"), 4, "0"),
        F.lit("/month="),
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lit("/day="),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        F.lit("/hour="),
        F.lpad(utc_hour(ts).cast("string"), 2, "0"),
    )


# SQL-text forms of the helpers above, for projections built with selectExpr.


def utc_date_sql(ts: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_micros({ts}) / {MICROS_PER_DAY}.0) AS INT))"


def utc_hour_sql(ts: str) -> str:
    return f"CAST(pmod(floor(unix_micros({ts}) / {MICROS_PER_HOUR}.0), 24) AS INT)"


def next_load_time_sql(ts: str) -> str:
    slot = f"(unix_micros({ts}) - pmod(unix_micros({ts}), {MICROS_PER_HOUR}) + {LOAD_MINUTE * MICROS_PER_MINUTE})"
    return f"timestamp_micros(CASE WHEN {slot} > unix_micros({ts}) THEN {slot} ELSE {slot} + {MICROS_PER_HOUR} END)"
