"""Gold dimensions built from the site and ticket catalogs, and a generated calendar.

Catalog listings are small, fixed lookup tables, so numbering them with
``row_number()`` over their listing order is cheap.  Ids are integers from 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkflow.operators.sequence import with_sequence

DEFAULT_TIMEZONE = "America/New_York"
CALENDAR_START = dt.date(2026, 1, 1)
CALENDAR_DAYS = 365


def _numbered(df: DataFrame, order: str, name: str) -> DataFrame:
    # Catalog listings only: a handful of rows, so one ordered window is fine.
    return df.withColumn(name, F.row_number().over(Window.orderBy(order)).cast("int"))


def dim_park(park_sites: DataFrame) -> DataFrame:
    parks = park_sites.filter(F.col("site_kind") == "park")
    return _numbered(parks, "list_pos", "park_id").select(
        "park_id",
        F.col("site_name").alias("park_name"),
        F.coalesce(F.col("timezone"), F.lit(DEFAULT_TIMEZONE)).alias("timezone"),
    )


def dim_ride(park_sites: DataFrame, parks: DataFrame) -> DataFrame:
    rides = park_sites.filter(F.col("site_kind") == "ride")
    kept = rides.join(parks.select("park_name", "park_id"), rides["park"] == F.col("park_name"), "inner")
    return _numbered(kept, "list_pos", "ride_id").select(
        "ride_id",
        F.col("site_name").alias("ride_name"),
        "park_id",
        F.col("site_type").alias("ride_type"),
    )


def dim_ticket_type(ticket_catalog: DataFrame) -> DataFrame:
    return _numbered(ticket_catalog, "list_pos", "ticket_type_id").select(
        "ticket_type_id",
        F.col("ticket_type").alias("ticket_name"),
        "price_tier",
        F.col("base_price").cast("decimal(10,2)").alias("base_price"),
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Consecutive days with calendar attributes; Sunday is day 1 and weeks are ISO weeks."""
    base = spark.range(days).selectExpr(f"date_add(DATE '{start.isoformat()}', CAST(id AS INT)) AS full_date")
    return base.selectExpr(
        "CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INT) AS date_id",
        "full_date",
        "date_format(full_date, 'EEE') AS day_of_week",
        "dayofweek(full_date) AS day_num",
        "weekofyear(full_date) AS week_num",
        "month(full_date) AS month_num",
        "date_format(full_date, 'MMM') AS month_name",
        "quarter(full_date) AS quarter",
        "year(full_date) AS year",
        "dayofweek(full_date) IN (1, 7) AS is_weekend",
    )


def extend_park_dimension(parks: DataFrame, seen_names: DataFrame) -> DataFrame:
    """Existing parks keep their ids; new names get max+1, max+2, ... in code-point order."""
    existing = parks.select("park_id", "park_name", "timezone", F.lit(False).alias("is_new"))
    names = seen_names.select(F.col("park").alias("park_name")).filter(F.col("park_name").isNotNull()).distinct()
    new = names.join(parks.select("park_name"), "park_name", "left_anti")
    top = parks.agg(F.coalesce(F.max("park_id"), F.lit(0)).alias("m")).first()["m"]
    new = with_sequence(new, ["park_name"], "park_id", start=int(top) + 1).select(
        "park_id", "park_name", F.lit(DEFAULT_TIMEZONE).alias("timezone"), F.lit(True).alias("is_new")
    )
    return existing.unionByName(new)


def seed_if_empty(target: DataFrame, seed: DataFrame) -> DataFrame:
    """The seed rows when ``target`` has no row at all, otherwise none (uncorrelated NOT EXISTS)."""
    return seed.where(~target.exists())
