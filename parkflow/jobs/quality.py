"""Data-test and rule-check jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.plans import quality as Q
from parkflow.plans.model import ParkModel
from parkflow.session import checkpoint_dir

SILVER_TABLES = (
    "stg_park_entry", "stg_hotel_checkin", "stg_queue_entry",
    "stg_ticket_sales", "stg_food_sales", "stg_gift_store_sales",
)


def _tables(m: ParkModel):
    def get(name: str) -> DataFrame:
        if name.startswith("raw_"):
            return m.bronze(name)
        if name.startswith("stg_"):
            return m.silver(name)
        return m.fact(name)

    return get


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the 47 not-null tests."""
    return Q.check_not_null(_tables(ParkModel(spark, root, keep_layers=True)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key values seen more than once, for the 18 uniqueness tests."""
    return Q.check_unique(_tables(ParkModel(spark, root, keep_layers=True)))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside their accepted lists, for the five accepted-value tests."""
    m = ParkModel(spark, root, keep_layers=True)
    return Q.check_accepted_values(_tables(m), m.inputs.park_sites, m.inputs.ticket_catalog)


def data_test_suite(spark: SparkSession, root: str) -> DataFrame:
    """All 70 data tests with failure counts and warn and error flags."""
    m = ParkModel(spark, root, keep_layers=True)
    return Q.data_test_suite(_tables(m), m.inputs.park_sites, m.inputs.ticket_catalog)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child key values with no parent, for the declared foreign keys."""
    from parkflow.jobs import layers as Lj
    from parkflow.plans import schedule as Sch

    m = ParkModel(spark, root, keep_layers=True)
    checkpoint_dir(spark)
    header = Lj.event_header(spark, root).select("event_id").checkpoint()
    children = []
    for fact in ("fact_park_entry", "fact_queue_entry", "fact_ticket_sale", "fact_food_sale", "fact_gift_store_sale"):
        f = m.fact(fact)
        children.append((fact, "park_id", f, m.dim_park, "park_id"))
        children.append((fact, "date_id", f, m.dim_date, "date_id"))
        children.append((fact, "event_id", f, header, "event_id"))
        if fact in ("fact_park_entry", "fact_ticket_sale"):
            children.append((fact, "ticket_type_id", f, m.dim_ticket_type, "ticket_type_id"))
        if fact == "fact_queue_entry":
            children.append((fact, "ride_id", f, m.dim_ride, "ride_id"))
    children.append(("dim_ride", "park_id", m.dim_ride, m.dim_park, "park_id"))
    sched = m.inputs.show_schedule
    perf = Sch.performances(sched)
    children.append(("performance_cast", "performance_id", Sch.performance_cast(sched), perf, "performance_id"))
    children.append(("performance_characters", "performance_id", Sch.performance_characters(sched), perf, "performance_id"))
    return Q.check_foreign_keys(children)


def check_ticket_prices(spark: SparkSession, root: str) -> DataFrame:
    """Ticket sales outside their price band or with a wrong total."""
    m = ParkModel(spark, root, shared_scan=True)
    return Q.check_ticket_prices(m.stg_ticket_sales, m.inputs.ticket_catalog)


def event_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Producer business rules applied to the six silver tables."""
    m = ParkModel(spark, root, shared_scan=True)
    return Q.event_contract_check({t: m.silver(t) for t in SILVER_TABLES}, m.inputs.park_sites, m.inputs.ticket_catalog)


def basket_totals(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed basket totals for food and gift sales, flagging disagreements."""
    m = ParkModel(spark, root, shared_scan=True)
    food = Q.basket_totals(m.bronze("raw_food_sale"), "food", "venue")
    gift = Q.basket_totals(m.bronze("raw_gift_store_sale"), "gift", "store")
    return food.unionByName(gift)
