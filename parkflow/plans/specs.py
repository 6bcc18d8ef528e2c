"""Declarations of the seven bronze event tables.

Each table takes the lake files under one topic prefix whose file name holds
its event type, and reads the listed fields in table column order.  The text
limits are the column widths of the bronze tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from parkflow.functions.json_fields import Field


@dataclass(frozen=True)
class BronzeSpec:
    table: str
    prefix: str  # lake folder of the topic, e.g. "arrivals"
    event_type: str  # the name fragment that routes a file here
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return ["raw_id", *[f.column for f in self.fields], "loaded_at", "s3_file_name", "raw_payload"]


def _ts() -> Field:
    return Field("event_timestamp", "timestamp", key="timestamp")


PARK_ENTRY = BronzeSpec(
    "raw_park_entry",
    "arrivals",
    "PARK_ENTRY",
    (
        Field("event_id", "text", 50),
        Field("guest_id", "text", 20),
        Field("park", "text", 50),
        Field("gate", "text", 50),
        Field("ticket_type", "text", 30),
        _ts(),
    ),
)

HOTEL_CHECKIN = BronzeSpec(
    "raw_hotel_checkin",
    "arrivals",
    "HOTEL_CHECKIN",
    (
        Field("event_id", "text", 50),
        Field("reservation_id", "text", 30),
        Field("resort", "text", 50),
        Field("room_type", "text", 20),
        Field("party_size", "int"),
        Field("origin_state", "text", 5, required=False),
        _ts(),
    ),
)

QUEUE_ENTRY = BronzeSpec(
    "raw_queue_entry",
    "arrivals",
    "QUEUE_ENTRY",
    (
        Field("event_id", "text", 50),
        Field("guest_id", "text", 20),
        Field("park", "text", 50),
        Field("ride", "text", 100),
        Field("wait_time_mins", "int"),
        _ts(),
    ),
)

TICKET_SALE_ONLINE = BronzeSpec(
    "raw_ticket_sale_online",
    "transactions",
    "TICKET_SALE_ONLINE",
    (
        Field("event_id", "text", 50),
        Field("order_id", "text", 30),
        Field("guest_id", "text", 20),
        Field("park", "text", 50),
        Field("ticket_type", "text", 30),
        Field("quantity", "int"),
        Field("unit_price", "money"),
        Field("total_price", "money"),
        Field("payment_method", "text", 20),
        Field("channel", "text", 10),
        _ts(),
    ),
)

TICKET_SALE_GATE = BronzeSpec(
    "raw_ticket_sale_gate",
    "transactions",
    "TICKET_SALE_GATE",
    (
        Field("event_id", "text", 50),
        Field("order_id", "text", 30),
        Field("guest_id", "text", 20),
        Field("park", "text", 50),
        Field("gate", "text", 50),
        Field("ticket_type", "text", 30),
        Field("quantity", "int"),
        Field("unit_price", "money"),
        Field("total_price", "money"),
        Field("payment_method", "text", 20),
        Field("channel", "text", 10),
        _ts(),
    ),
)

FOOD_SALE = BronzeSpec(
    "raw_food_sale",
    "transactions",
    "FOOD_SALE",
    (
        Field("event_id", "text", 50),
        Field("order_id", "text", 30),
        Field("guest_id", "text", 20),
        Field("park", "text", 50),
        Field("venue", "text", 100),
        Field("items", "variant", required=False),
        Field("total_price", "money"),
        Field("payment_method", "text", 20),
        _ts(),
    ),
)

GIFT_STORE_SALE = BronzeSpec(
    "raw_gift_store_sale",
    "transactions",
    "GIFT_STORE_SALE",
    (
        Field("event_id", "text", 50),
        Field("order_id", "text", 30),
        Field("guest_id", "text", 20),
        Field("park", "text", 50),
        Field("store", "text", 100),
        Field("items", "variant", required=False),
        Field("total_price", "money"),
        Field("payment_method", "text", 20),
        _ts(),
    ),
)

BRONZE_SPECS: tuple[BronzeSpec, ...] = (
    PARK_ENTRY,
    HOTEL_CHECKIN,
    QUEUE_ENTRY,
    TICKET_SALE_ONLINE,
    TICKET_SALE_GATE,
    FOOD_SALE,
    GIFT_STORE_SALE,
)
BRONZE_BY_TABLE = {s.table: s for s in BRONZE_SPECS}

# Which bronze tables each topic folder feeds.
TOPIC_TABLES = {
    "arrivals": ("raw_park_entry", "raw_hotel_checkin", "raw_queue_entry"),
    "transactions": (
        "raw_ticket_sale_online",
        "raw_ticket_sale_gate",
        "raw_food_sale",
        "raw_gift_store_sale",
    ),
}

# Event topics and the lake folder each one lands in.
TOPIC_PREFIX = {"park-arrivals": "arrivals", "park-transactions": "transactions"}
PREFIX_TOPIC = {v: k for k, v in TOPIC_PREFIX.items()}
