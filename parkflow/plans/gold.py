"""Gold facts: silver rows with natural keys replaced by dimension ids.

Every lookup is an inner match on exact text (after silver's lower-casing), so
an unknown park, a park with a trailing space or a date outside the calendar
drops the row; ``unmatched_rows`` lists what each fact drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.operators.lookup import Lookup, first_missing, lookup_all, unmatched

PARK_ENTRY_COLUMNS = [
    "event_id", "guest_id", "park_id", "ticket_type_id", "date_id", "event_hour", "gate",
    "event_timestamp", "loaded_at", "s3_file_name",
]
QUEUE_ENTRY_COLUMNS = [
    "event_id", "guest_id", "park_id", "ride_id", "date_id", "event_hour", "wait_time_mins",
    "wait_category", "event_timestamp", "loaded_at", "s3_file_name",
]
TICKET_SALE_COLUMNS = [
    "event_id", "order_id", "guest_id", "park_id", "ticket_type_id", "date_id", "event_hour",
    "quantity", "unit_price", "total_price", "payment_method", "channel", "event_timestamp",
    "loaded_at", "s3_file_name",
]
# Declared columns of the ticket-sale table in the gold schema.
TICKET_SALE_DECLARED = TICKET_SALE_COLUMNS[:13]


def basket_fact_columns(place: str) -> list[str]:
    return [
        "line_item_id", "event_id", "order_id", "guest_id", "park_id", "date_id", "event_hour",
        place, "item_name", "item_category", "quantity", "unit_price", "subtotal",
        "payment_method", "event_timestamp", "loaded_at",
    ]


class Dimensions:
    """The dimension tables a fact build looks up."""

    def __init__(self, park: DataFrame, ride: DataFrame, ticket_type: DataFrame, date: DataFrame):
        self.park = park
        self.ride = ride
        self.ticket_type = ticket_type
        self.date = date

    def park_lookup(self) -> Lookup:
        return Lookup("park", self.park, "park", "park_name", "park_id")

    def ride_lookup(self) -> Lookup:
        return Lookup("ride", self.ride, "ride", "ride_name", "ride_id")

    def ticket_lookup(self) -> Lookup:
        return Lookup("ticket_type", self.ticket_type, "ticket_type", "ticket_name", "ticket_type_id")

    def date_lookup(self) -> Lookup:
        return Lookup("date", self.date, "event_date", "full_date", "date_id")


FACTS = {
    # fact name -> (lookups to apply, row key, columns)
    "fact_park_entry": (("park", "ticket_type", "date"), "event_id", PARK_ENTRY_COLUMNS),
    "fact_queue_entry": (("park", "ride", "date"), "event_id", QUEUE_ENTRY_COLUMNS),
    "fact_ticket_sale": (("park", "ticket_type", "date"), "event_id", TICKET_SALE_COLUMNS),
    "fact_food_sale": (("park", "date"), "line_item_id", basket_fact_columns("venue")),
    "fact_gift_store_sale": (("park", "date"), "line_item_id", basket_fact_columns("store")),
}


def _lookups(dims: Dimensions, names: tuple[str, ...]) -> list[Lookup]:
    table = {
        "park": dims.park_lookup,
        "ride": dims.ride_lookup,
        "ticket_type": dims.ticket_lookup,
        "date": dims.date_lookup,
    }
    return [table[n]() for n in names]


def with_ids(name: str, silver: DataFrame, dims: Dimensions) -> DataFrame:
    """The silver rows that fact ``name`` keeps, with all their columns and the dimension ids."""
    return lookup_all(silver, _lookups(dims, FACTS[name][0]))


def build_fact(name: str, silver: DataFrame, dims: Dimensions) -> DataFrame:
    return with_ids(name, silver, dims).select(*FACTS[name][2])


def missing_dimension(name: str, silver: DataFrame, dims: Dimensions, row_key: str) -> DataFrame:
    """Every silver row's ``row_key`` and the dimension for which fact ``name`` drops it, null if it is kept."""
    return first_missing(silver, _lookups(dims, FACTS[name][0]), row_key)


def unmatched_rows(name: str, silver: DataFrame, dims: Dimensions) -> DataFrame:
    names, key, _ = FACTS[name]
    return unmatched(silver, _lookups(dims, names), key).select(
        F.lit(name).alias("fact_table"), "row_key", "missing"
    )


def conform_to_declared(df: DataFrame, declared: list[str]) -> DataFrame:
    """Project a model onto the declared columns of its table, dropping the rest."""
    missing = [c for c in declared if c not in df.columns]
    if missing:
        raise ValueError(f"model lacks declared columns {missing}")
    return df.select(*declared)
