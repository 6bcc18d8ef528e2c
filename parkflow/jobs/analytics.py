"""Analytics jobs: approximate counts, item pairs, ride flow, guest segments and wait forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.plans import analytics as A
from parkflow.plans import reports as R
from parkflow.plans.model import ParkModel
from parkflow.session import scratch_dir


def approx_distinct_guests(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_guests(ParkModel(spark, root).stg_park_entry)


def approx_wait_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_wait_percentiles(ParkModel(spark, root).stg_queue_entry)


def approx_heavy_guests(spark: SparkSession, root: str) -> DataFrame:
    m = ParkModel(spark, root, shared_scan=True)
    events = A.guest_event_rows(
        [m.stg_park_entry, m.stg_queue_entry, m.stg_ticket_sales], [m.stg_food_sales, m.stg_gift_store_sales]
    )
    return A.heavy_guests(events)


def basket_item_pairs(spark: SparkSession, root: str) -> DataFrame:
    m = ParkModel(spark, root, shared_scan=True)
    return A.basket_item_pairs(m.stg_food_sales, "food").unionByName(A.basket_item_pairs(m.stg_gift_store_sales, "gift"))


def ride_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    return A.ride_rank(ParkModel(spark, root).stg_queue_entry)


def guest_spend_segments(spark: SparkSession, root: str) -> DataFrame:
    """K-means spending segments of guests, with their loyalty tier where known."""
    from parkflow.jobs.guests import guest_master_latest

    m = ParkModel(spark, root, shared_scan=True)
    spend = R.guest_daily_spend(m.stg_ticket_sales, m.stg_food_sales, m.stg_gift_store_sales)
    feats = A.guest_features(spend, m.stg_park_entry)
    segs = A.spend_segments(feats)
    tiers = guest_master_latest(spark, root).select("guest_id", F.lower(F.trim("loyalty_tier")).alias("loyalty_tier"))
    return segs.join(tiers, "guest_id", "left")


def wait_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast waits of the last quarter of the year, from a model of the months before."""
    return A.wait_time_forecast(ParkModel(spark, root).stg_queue_entry, scratch_dir(spark, "wait-forecast"))
