"""Guest master jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.plans import guests as Gu
from parkflow.plans import warehouse as W
from parkflow.plans.compaction import compact_lake
from parkflow.plans.erasure import erase_guests
from parkflow.plans.model import ParkModel
from parkflow.session import scratch_dir
from parkflow.sources.inputs import Inputs


def guest_master_load(spark: SparkSession, root: str) -> DataFrame:
    """Guest rows parsed from the guest master CSV lines."""
    return Gu.guest_master_load(Inputs(spark, root).guest_csv_lines)


def guest_row_count(spark: SparkSession, root: str) -> DataFrame:
    """The guest table's row count; raises when the load produced no rows."""
    guests = guest_master_load(spark, root)
    n = guests.count()
    if n == 0:
        raise RuntimeError("guest table is empty after loading")
    return spark.createDataFrame([("guests", n)], "table_name string, row_count bigint")


def guest_preview(spark: SparkSession, root: str) -> DataFrame:
    """Guest count and the first 50 guest ids in id order."""
    return Gu.guest_preview(guest_master_load(spark, root))


def guest_master_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current row per guest, the latest file winning."""
    return Gu.guest_master_latest(guest_master_load(spark, root))


def guest_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last seen times per guest from park, queue and sale events."""
    m = ParkModel(spark, root, shared_scan=True)
    events = Gu.guest_events(
        [m.stg_park_entry, m.stg_queue_entry, m.stg_ticket_sales], [m.stg_food_sales, m.stg_gift_store_sales]
    )
    return Gu.guest_first_last_seen(guest_master_latest(spark, root), events)


def guest_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The stored guest table after merging all guest files, with seen times from all events."""
    m = ParkModel(spark, root, shared_scan=True)
    events = Gu.guest_events(
        [m.stg_park_entry, m.stg_queue_entry, m.stg_ticket_sales], [m.stg_food_sales, m.stg_gift_store_sales]
    )
    warehouse = W.Warehouse(spark, scratch_dir(spark, "guest-table"))
    return W.refresh_guests(spark, warehouse, m.inputs.guest_csv_lines, events).drop("created_at")


def loyalty_tier_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend per loyalty tier of the current guest master."""
    from parkflow.jobs.reports import guest_daily_spend

    spend = guest_daily_spend(spark, root).groupBy("guest_id").agg(F.sum("total_spend").alias("spend"))
    latest = guest_master_latest(spark, root).select("guest_id", "loyalty_tier")
    joined = spend.join(latest.withColumn("_matched", F.lit(True)), "guest_id", "left")
    tier = F.lower(F.trim(F.col("loyalty_tier")))
    label = (
        F.when(F.col("_matched").isNull(), F.lit("unmatched"))
        .when(tier.isNull() | (tier == ""), F.lit("unknown"))
        .otherwise(tier)
    )
    out = joined.groupBy(label.alias("loyalty_tier")).agg(
        F.countDistinct("guest_id").alias("guests"), F.sum("spend").cast("decimal(20,2)").alias("total_spend")
    )
    return out.withColumn("avg_spend_per_guest", (F.col("total_spend") / F.col("guests")).cast("double"))


def guest_erasure(spark: SparkSession, root: str, ids: list[str] | None = None) -> DataFrame:
    """Erase guests from the lake and every table of a warehouse; rows before and rows erased per table.

    Without ``ids``, the guest with most queue entries is erased.
    """
    m, wh = ParkModel(spark, root, shared_scan=True), W.Warehouse(spark, scratch_dir(spark, "erasure"))
    lake = f"{wh.root}/joined_lake"
    compact_lake(m.inputs.lake_objects, lake)
    W.build_all(m, wh)
    if ids is None:
        busiest = wh.table("stg_queue_entry").groupBy("guest_id").count().orderBy(F.desc("count"), "guest_id").first()
        ids = [busiest.guest_id] if busiest else []
    return erase_guests(spark, wh, lake, ids)
