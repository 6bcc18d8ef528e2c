"""Jobs that build the bronze, silver and gold tables of an input folder.

Each job takes a Spark session and the folder holding the raw tables and
returns the table's rows as a DataFrame; ``parkflow.plans.warehouse`` stores
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.plans import bronze as B
from parkflow.plans import dimensions as D
from parkflow.plans import gold as G
from parkflow.plans import hourly as H
from parkflow.plans.model import ParkModel
from parkflow.plans.specs import BRONZE_SPECS
from parkflow.session import remove_scratch, scratch_dir, use_utc
from parkflow.sources import lake as L
from parkflow.sources.inputs import Inputs

# ---------------------------------------------------------------- lake scans


def lake_scan_hour(spark: SparkSession, root: str, topic: str = "arrivals", date: str | None = "2026-07-04",
                   hour: int | None = 17, as_of=None) -> DataFrame:
    """Objects of one topic and one UTC hour folder."""
    use_utc(spark)
    return L.lake_scan_hour(Inputs(spark, root).lake_objects, topic, date, hour, as_of)


def lake_scan_type(spark: SparkSession, root: str, prefix: str = "transactions", event_type: str = "FOOD_SALE") -> DataFrame:
    """Objects of one event type, routed by file name, with their partition values."""
    return L.lake_scan_type(Inputs(spark, root).lake_objects, prefix, event_type)


def json_document_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every lake object parsed as one JSON document."""
    return L.json_document_scan(Inputs(spark, root).lake_objects)


# ---------------------------------------------------------------- bronze


def _bronze(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return ParkModel(spark, root).bronze(table)

    job.__name__ = table
    job.__doc__ = f"Rows of bronze table {table} loaded from every lake file routed to it."
    return job


bronze_park_entry = _bronze("raw_park_entry")
bronze_hotel_checkin = _bronze("raw_hotel_checkin")
bronze_queue_entry = _bronze("raw_queue_entry")
bronze_ticket_sale_online = _bronze("raw_ticket_sale_online")
bronze_ticket_sale_gate = _bronze("raw_ticket_sale_gate")
bronze_food_sale = _bronze("raw_food_sale")
bronze_gift_store_sale = _bronze("raw_gift_store_sale")


def bronze_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every lake file a bronze load matched but could not load, with reason and field."""
    use_utc(spark)
    return B.load_rejects(Inputs(spark, root).lake_objects)


def bronze_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Load the lake into the bronze tables of a new warehouse: files matched, rows loaded and rejected per table.

    The warehouse is removed after the load; the job raises if a table failed.
    """
    use_utc(spark)
    warehouse = scratch_dir(spark, "bronze-report")
    try:
        return H.load_lake(spark, Inputs(spark, root).lake_objects, warehouse)
    finally:
        remove_scratch(spark, warehouse)


EVENT_TYPES = {s.table: s.event_type for s in BRONZE_SPECS}


def event_header(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per event id across the seven bronze tables."""
    return B.latest_headers(B.event_rows(ParkModel(spark, root).inputs.lake_objects).drop("event_timestamp"))


# ---------------------------------------------------------------- silver


def silver_park_entry(spark: SparkSession, root: str) -> DataFrame:
    """Park entries, latest load per event, categories lower-cased, UTC date and hour."""
    return ParkModel(spark, root).stg_park_entry


def silver_hotel_checkin(spark: SparkSession, root: str) -> DataFrame:
    """Hotel check-ins, latest load per event."""
    return ParkModel(spark, root).stg_hotel_checkin


def silver_queue_entry(spark: SparkSession, root: str) -> DataFrame:
    """Ride queue entries with a wait category, latest load per event."""
    return ParkModel(spark, root).stg_queue_entry


def silver_ticket_sales(spark: SparkSession, root: str) -> DataFrame:
    """Online and gate ticket sales, latest load per event across both channels."""
    return ParkModel(spark, root).stg_ticket_sales


def silver_food_sales(spark: SparkSession, root: str) -> DataFrame:
    """Food baskets flattened to one row per line item, latest load per line."""
    return ParkModel(spark, root).stg_food_sales


def silver_gift_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Gift baskets flattened to one row per line item, latest load per line."""
    return ParkModel(spark, root).stg_gift_store_sales


# ---------------------------------------------------------------- dimensions


def dim_park(spark: SparkSession, root: str) -> DataFrame:
    return ParkModel(spark, root).dim_park


def dim_ride(spark: SparkSession, root: str) -> DataFrame:
    return ParkModel(spark, root).dim_ride


def dim_ticket_type(spark: SparkSession, root: str) -> DataFrame:
    return ParkModel(spark, root).dim_ticket_type


def dimension_key_extension(spark: SparkSession, root: str) -> DataFrame:
    """The park dimension extended with park names seen in silver events."""
    m = ParkModel(spark, root, shared_scan=True)
    seen = None
    for t in ("stg_park_entry", "stg_queue_entry", "stg_ticket_sales", "stg_food_sales", "stg_gift_store_sales"):
        part = m.silver(t).select("park")
        seen = part if seen is None else seen.unionByName(part)
    return D.extend_park_dimension(m.dim_park, seen)


def dimension_seed_once(spark: SparkSession, root: str) -> DataFrame:
    """The four dimensions after seeding twice from empty: each member once."""
    m = ParkModel(spark, root)
    members = {
        "dim_park": m.dim_park.select(F.col("park_id").alias("member_id"), F.col("park_name").alias("member_name")),
        "dim_ride": m.dim_ride.select(F.col("ride_id").alias("member_id"), F.col("ride_name").alias("member_name")),
        "dim_ticket_type": m.dim_ticket_type.select(
            F.col("ticket_type_id").alias("member_id"), F.col("ticket_name").alias("member_name")
        ),
        "dim_date": m.dim_date.select(
            F.col("date_id").alias("member_id"), F.date_format("full_date", "yyyy-MM-dd").alias("member_name")
        ),
    }
    out = None
    for name, seed in members.items():
        target = seed.limit(0)
        for _ in range(2):  # the second run must add nothing
            target = target.unionByName(D.seed_if_empty(target, seed))
        part = target.select(F.lit(name).alias("dimension"), "member_id", "member_name")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- gold


def _fact(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return ParkModel(spark, root).fact(name)

    job.__name__ = name
    job.__doc__ = f"Gold fact {name}: silver rows with dimension ids (inner lookups)."
    return job


fact_park_entry = _fact("fact_park_entry")
fact_queue_entry = _fact("fact_queue_entry")
fact_ticket_sale = _fact("fact_ticket_sale")
fact_food_sale = _fact("fact_food_sale")
fact_gift_store_sale = _fact("fact_gift_store_sale")


def unmatched_dimension_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows each fact drops, with the first dimension that missed."""
    m = ParkModel(spark, root, shared_scan=True)
    out = None
    for name in G.FACTS:
        part = m.unmatched(name)
        out = part if out is None else out.unionByName(part)
    return out


def full_refresh_conform(spark: SparkSession, root: str) -> DataFrame:
    """The ticket-sale fact projected onto the columns the gold schema declares."""
    return G.conform_to_declared(ParkModel(spark, root).fact("fact_ticket_sale"), G.TICKET_SALE_DECLARED)


# ---------------------------------------------------------------- independent SQL
# Independent statements of what some jobs return, over the raw tables as views.

DIM_PARK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY list_pos) AS INTEGER) AS park_id,
       site_name AS park_name,
       coalesce(timezone, 'America/New_York') AS timezone
FROM park_sites WHERE site_kind = 'park'
"""

DIM_RIDE_SQL = """
WITH parks AS (
  SELECT row_number() OVER (ORDER BY list_pos) AS park_id, site_name AS park_name
  FROM park_sites WHERE site_kind = 'park'
)
SELECT CAST(row_number() OVER (ORDER BY s.list_pos) AS INTEGER) AS ride_id,
       s.site_name AS ride_name, CAST(p.park_id AS INTEGER) AS park_id, s.site_type AS ride_type
FROM park_sites s JOIN parks p ON s.park = p.park_name
WHERE s.site_kind = 'ride'
"""

DIM_TICKET_TYPE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY list_pos) AS INTEGER) AS ticket_type_id,
       ticket_type AS ticket_name, price_tier, CAST(base_price AS DECIMAL(10,2)) AS base_price
FROM ticket_catalog
"""

DIMENSION_MEMBERS_SQL = f"""
SELECT 'dim_park' AS dimension, park_id AS member_id, park_name AS member_name FROM ({DIM_PARK_SQL})
UNION ALL
SELECT 'dim_ride', ride_id, ride_name FROM ({DIM_RIDE_SQL})
UNION ALL
SELECT 'dim_ticket_type', ticket_type_id, ticket_name FROM ({DIM_TICKET_TYPE_SQL})
UNION ALL
SELECT 'dim_date', CAST(strftime(d, '%Y%m%d') AS INTEGER), strftime(d, '%Y-%m-%d')
FROM (SELECT DATE '2026-01-01' + CAST(i AS INTEGER) AS d FROM range(365) t(i))
"""

LAKE_SCAN_TYPE_FOOD_SQL = """
SELECT object_key,
       TRY_CAST(regexp_extract(object_key, '/year=([0-9]+)/', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(object_key, '/month=([0-9]+)/', 1) AS INTEGER) AS month,
       TRY_CAST(regexp_extract(object_key, '/day=([0-9]+)/', 1) AS INTEGER) AS day,
       TRY_CAST(regexp_extract(object_key, '/hour=([0-9]+)/', 1) AS INTEGER) AS hour
FROM lake_objects
WHERE starts_with(object_key, 'transactions/')
  AND contains(regexp_extract(object_key, '[^/]*$'), 'FOOD_SALE')
  AND ends_with(object_key, '.json')
"""

LAKE_SCAN_HOUR_SQL = """
SELECT object_key, size_bytes, last_modified AT TIME ZONE 'UTC' AS last_modified
FROM lake_objects
WHERE starts_with(object_key, 'arrivals/year=2026/month=07/day=04/hour=17/')
"""
