"""The guest master: CSV lines loaded into the guest table, and guest views.

Lines arrive as (file_name, line_no, line_text).  The CSV is parsed with
Spark's own CSV parser (``from_csv``), which handles quoted commas and doubled
quotes, pads short rows with nulls and drops extra fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.operators.dedupe import latest_per_key

GUEST_FIELDS = ["guest_id", "first_name", "last_name", "email", "origin_state", "loyalty_tier"]
GUEST_ID_LIMIT = 20
_SCHEMA = ", ".join(f"{c} string" for c in GUEST_FIELDS)


def guest_master_load(lines: DataFrame) -> DataFrame:
    """One guest row per data line; header, blank, unbalanced or bad-id lines are skipped."""
    text = F.col("line_text")
    quotes = F.length(text) - F.length(F.regexp_replace(text, '"', ""))
    data = lines.filter(
        (F.col("line_no") > 1)
        & (F.trim(text) != "")
        & (quotes % 2 == 0)
    )
    parsed = data.select(
        "file_name",
        "line_no",
        F.from_csv(text, _SCHEMA, {"escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
                                   "ignoreTrailingWhiteSpace": "false"}).alias("g"),
    )
    cols = [F.when(F.col(f"g.{c}") != "", F.col(f"g.{c}")).alias(c) for c in GUEST_FIELDS]
    out = parsed.select("file_name", "line_no", *cols)
    out = out.filter(F.col("guest_id").isNull() | (F.length("guest_id") <= GUEST_ID_LIMIT))
    return out.select(
        "file_name",
        "line_no",
        *GUEST_FIELDS,
        F.lit(None).cast("timestamp").alias("first_seen_at"),
        F.lit(None).cast("timestamp").alias("last_seen_at"),
    )


def guest_master_latest(guests: DataFrame) -> DataFrame:
    """One row per guest id, from the greatest file name and then line number."""
    keyed = guests.filter(F.col("guest_id").isNotNull())
    latest = latest_per_key(keyed, "guest_id", ["file_name", "line_no"])
    return latest.select(*GUEST_FIELDS, "file_name")


def guest_preview(guests: DataFrame, n: int = 50) -> DataFrame:
    """The guest count and the first ``n`` guest ids in code-point order.

    ``orderBy().limit()`` plans a top-k: each task keeps its best ``n`` rows.
    """
    from pyspark.sql import Window

    total = guests.select(F.count(F.lit(1))).scalar()
    top = guests.select("guest_id").orderBy(F.col("guest_id").asc_nulls_last()).limit(n)
    # At most n rows remain, so numbering them in one window is cheap.
    w = Window.orderBy(F.col("guest_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "guest_id", total.alias("total_guests"))


def guest_events(per_event: list[DataFrame], per_line: list[DataFrame]) -> DataFrame:
    """(guest_id, first, last, events) per event: event tables as they are, basket
    tables reduced to one row per event id."""
    parts = [
        df.select("guest_id", F.col("event_timestamp").alias("first_ts"), F.col("event_timestamp").alias("last_ts"))
        for df in per_event
    ]
    for df in per_line:
        parts.append(
            df.groupBy("guest_id", "event_id").agg(
                F.min("event_timestamp").alias("first_ts"), F.max("event_timestamp").alias("last_ts")
            ).drop("event_id")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seen_times(events: DataFrame) -> DataFrame:
    return events.groupBy("guest_id").agg(
        F.min("first_ts").alias("first_seen_at"),
        F.max("last_ts").alias("last_seen_at"),
        F.count(F.lit(1)).alias("event_count"),
    )


def merge_guests(stored: DataFrame, latest: DataFrame, events: DataFrame) -> DataFrame:
    """The stored guests with new and changed rows of ``latest``, and seen times from all ``events``.

    A guest's row replaces the stored one, empty fields included; ``created_at``
    stays that of the first insert.
    """
    details = F.struct(*GUEST_FIELDS[1:])
    old = stored.select("guest_id", details.alias("old"), "created_at")
    guests = old.join(latest.select("guest_id", details.alias("new")), "guest_id", "full").select(
        "guest_id", F.coalesce("new", "old").alias("details"), F.coalesce("created_at", F.current_timestamp()).alias("created_at"))
    return guests.join(seen_times(events), "guest_id", "left").select(
        "guest_id", "details.*", "first_seen_at", "last_seen_at", "created_at")


def guest_first_last_seen(guests: DataFrame, events: DataFrame) -> DataFrame:
    """First and last event time and event count per guest of the guest table."""
    return guests.select("guest_id").join(seen_times(events), "guest_id", "left").select(
        "guest_id", "first_seen_at", "last_seen_at", F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count")
    )
