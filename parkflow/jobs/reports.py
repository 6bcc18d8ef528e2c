"""Report jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkflow.plans import reports as R
from parkflow.plans import restatement as Re
from parkflow.plans.model import ParkModel
from parkflow.plans.silver import VERSIONS


def item_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per park, day and item for food and gift sales."""
    m = ParkModel(spark, root)
    return R.item_revenue(m.fact("fact_food_sale"), m.fact("fact_gift_store_sale"))


def top_items_per_park(spark: SparkSession, root: str) -> DataFrame:
    """The three best-earning items per park for food and for gifts."""
    return R.top_items_per_park(item_revenue(spark, root))


def hourly_park_attendance(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_park_attendance(ParkModel(spark, root).fact("fact_park_entry"))


def ride_wait_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.ride_wait_summary(ParkModel(spark, root).fact("fact_queue_entry"))


def ticket_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.ticket_revenue_daily(ParkModel(spark, root).fact("fact_ticket_sale"))


def guest_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    m = ParkModel(spark, root)
    return R.guest_daily_spend(m.stg_ticket_sales, m.stg_food_sales, m.stg_gift_store_sales)


def hotel_checkins_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.hotel_checkins_daily(ParkModel(spark, root).stg_hotel_checkin)


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    m = ParkModel(spark, root)
    return R.revenue_rollup(m.fact("fact_ticket_sale"), m.fact("fact_food_sale"), m.fact("fact_gift_store_sale"), m.dim_date)


def gate_peak_quarter_hours(spark: SparkSession, root: str) -> DataFrame:
    return R.gate_peak_quarter_hours(ParkModel(spark, root).fact("fact_park_entry"))


def entry_to_first_queue(spark: SparkSession, root: str) -> DataFrame:
    m = ParkModel(spark, root)
    return R.entry_to_first_queue(m.stg_park_entry, m.stg_queue_entry)


def entry_ticket_match(spark: SparkSession, root: str) -> DataFrame:
    """The ticket sale behind each park entry, so that entries without a known ticket stand out."""
    m = ParkModel(spark, root)
    return R.entry_ticket_match(m.stg_park_entry, m.stg_ticket_sales)


def park_daily_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Attendance, ride waits, revenue and revenue per guest for each park and day."""
    m = ParkModel(spark, root)
    facts = ("fact_park_entry", "fact_queue_entry", "fact_ticket_sale", "fact_food_sale", "fact_gift_store_sale")
    return R.park_daily_scorecard(*(m.fact(f) for f in facts))


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How far each park's daily revenue moved after it was first reported, and how much came from late sales."""
    m = ParkModel(spark, root)
    amounts = {"fact_ticket_sale": "total_price", "fact_food_sale": "subtotal", "fact_gift_store_sale": "subtotal"}
    sales = []
    for fact, amount in amounts.items():
        versions = VERSIONS[m.FACT_SOURCES[fact]]
        sales.append((fact, amount, versions, versions.rows(*[m.bronze(t) for t in versions.sources])))
    return Re.revenue_restatement(sales, m.dims)
