"""Silver models: cleaned, typed and deduplicated events.

Each model lower-cases its categorical columns (never trims, never changes an
id), adds the UTC ``event_date`` and ``event_hour``, and keeps one row per key:
the greatest ``loaded_at``, ties broken by ``event_timestamp`` and then by the
remaining output columns in column order (nulls lowest).  Nothing is filtered
on its values.

The basket models flatten each sale's ``items`` array to one row per line,
keyed ``{event_id}_{position}``.  Lines deduplicate one by one, so a re-sent
shorter basket replaces its lines and leaves the older trailing lines in place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions import json_fields as jf
from parkflow.functions.time import utc_date, utc_date_sql, utc_hour, utc_hour_sql
from parkflow.operators.dedupe import latest_per_key, tie_break_order

PARK_ENTRY_COLUMNS = [
    "event_id", "guest_id", "park", "gate", "ticket_type",
    "event_timestamp", "event_date", "event_hour", "loaded_at", "s3_file_name",
]
HOTEL_CHECKIN_COLUMNS = [
    "event_id", "reservation_id", "resort", "room_type", "party_size", "origin_state",
    "event_timestamp", "event_date", "event_hour", "loaded_at", "s3_file_name",
]
QUEUE_ENTRY_COLUMNS = [
    "event_id", "guest_id", "park", "ride", "wait_time_mins", "wait_category",
    "event_timestamp", "event_date", "event_hour", "loaded_at", "s3_file_name",
]
TICKET_SALES_COLUMNS = [
    "event_id", "order_id", "guest_id", "park", "gate", "ticket_type", "quantity",
    "unit_price", "total_price", "payment_method", "channel",
    "event_timestamp", "event_date", "event_hour", "loaded_at", "s3_file_name",
]


def basket_columns(place: str) -> list[str]:
    return [
        "event_id", "order_id", "guest_id", "park", place, "order_total", "payment_method",
        "event_timestamp", "event_date", "event_hour", "item_name", "item_category",
        "quantity", "unit_price", "subtotal", "line_item_id", "loaded_at",
    ]


def event_time_parts(ts: str = "event_timestamp") -> list[Column]:
    return [utc_date(F.col(ts)).alias("event_date"), utc_hour(F.col(ts)).alias("event_hour")]


def _time_parts_sql(ts: str = "event_timestamp") -> list[str]:
    return [f"{utc_date_sql(ts)} AS event_date", f"{utc_hour_sql(ts)} AS event_hour"]


def wait_category(mins: Column) -> Column:
    """Below 15 is short, below 45 medium, anything else (null included) long."""
    return F.when(mins < 15, "short").when(mins < 45, "medium").otherwise("long")


WAIT_CATEGORY_SQL = "CASE WHEN wait_time_mins < 15 THEN 'short' WHEN wait_time_mins < 45 THEN 'medium' ELSE 'long' END"


def version_order(key: str, columns: list[str]) -> list[str]:
    """The columns by which the rows of one key are compared; the greatest row is kept."""
    return tie_break_order(columns, ["loaded_at", "event_timestamp"], key)


def _latest(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    return latest_per_key(df, key, version_order(key, columns)).select(*columns)


def park_entry_rows(bronze: DataFrame, *carried: str) -> DataFrame:
    return bronze.selectExpr(
        "event_id", "guest_id", "lower(park) AS park", "lower(gate) AS gate", "lower(ticket_type) AS ticket_type",
        "event_timestamp", *_time_parts_sql(), "loaded_at", "s3_file_name", *carried,
    )


def park_entry(bronze: DataFrame) -> DataFrame:
    return _latest(park_entry_rows(bronze), "event_id", PARK_ENTRY_COLUMNS)


def hotel_checkin_rows(bronze: DataFrame, *carried: str) -> DataFrame:
    return bronze.selectExpr(
        "event_id", "reservation_id", "lower(resort) AS resort", "lower(room_type) AS room_type",
        "party_size", "upper(origin_state) AS origin_state",
        "event_timestamp", *_time_parts_sql(), "loaded_at", "s3_file_name", *carried,
    )


def hotel_checkin(bronze: DataFrame) -> DataFrame:
    return _latest(hotel_checkin_rows(bronze), "event_id", HOTEL_CHECKIN_COLUMNS)


def queue_entry_rows(bronze: DataFrame, *carried: str) -> DataFrame:
    return bronze.selectExpr(
        "event_id", "guest_id", "lower(park) AS park", "lower(ride) AS ride",
        "wait_time_mins", f"{WAIT_CATEGORY_SQL} AS wait_category",
        "event_timestamp", *_time_parts_sql(), "loaded_at", "s3_file_name", *carried,
    )


def queue_entry(bronze: DataFrame) -> DataFrame:
    return _latest(queue_entry_rows(bronze), "event_id", QUEUE_ENTRY_COLUMNS)


_TICKET_UNION_COLUMNS = [
    "event_id", "order_id", "guest_id", "park", "gate", "ticket_type", "quantity",
    "unit_price", "total_price", "payment_method", "channel", "event_timestamp", "loaded_at", "s3_file_name",
]


def ticket_sales_union(online: DataFrame, gate: DataFrame, *carried: str) -> DataFrame:
    """Both channels, all rows kept; online sales have no gate."""
    columns = [*_TICKET_UNION_COLUMNS, *carried]
    on = online.selectExpr(*[("CAST(NULL AS STRING) AS gate" if c == "gate" else c) for c in columns])
    return on.unionByName(gate.select(*columns))


def ticket_sales_rows(online: DataFrame, gate: DataFrame, *carried: str) -> DataFrame:
    return ticket_sales_union(online, gate, *carried).selectExpr(
        "event_id", "order_id", "guest_id", "lower(park) AS park", "lower(gate) AS gate",
        "lower(ticket_type) AS ticket_type", "quantity", "unit_price", "total_price",
        "lower(payment_method) AS payment_method", "lower(channel) AS channel",
        "event_timestamp", *_time_parts_sql(), "loaded_at", "s3_file_name", *carried,
    )


def ticket_sales(online: DataFrame, gate: DataFrame) -> DataFrame:
    return _latest(ticket_sales_rows(online, gate), "event_id", TICKET_SALES_COLUMNS)


def _item_value(item: Column, key: str, kind: str) -> Column:
    raw = F.try_variant_get(item, f"$.{key}", "variant")
    vtype = F.schema_of_variant(raw)
    is_num = vtype.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | vtype.startswith("DECIMAL")
    ok = is_num | (vtype == "STRING")
    if kind == "text":
        return F.when(ok, F.try_variant_get(raw, "$", "string"))
    number = F.try_variant_get(raw, "$", jf.EXACT_DECIMAL)
    if kind == "int":
        return F.when(ok, F.round(number, 0).try_cast("int"))
    return F.when(ok, F.round(number, 2).try_cast("decimal(10,2)"))


def _item_value_sql(item: str, key: str, kind: str) -> str:
    raw = f"try_variant_get({item}, '$.{key}', 'variant')"
    return jf.convert_sql(raw, f"schema_of_variant({raw})", kind)


def basket_lines(bronze: DataFrame, place: str, *carried: str) -> DataFrame:
    """Flatten baskets to lines, before deduplication; an empty or null basket gives none."""
    exploded = bronze.selectExpr(
        "event_id", "order_id", "guest_id", "park", place, "total_price", "payment_method",
        "event_timestamp", "loaded_at", *carried,
        "posexplode(try_variant_get(items, '$', 'array<variant>')) AS (pos, item)",
    )
    return exploded.selectExpr(
        "event_id", "order_id", "guest_id", "lower(park) AS park", f"lower({place}) AS {place}",
        "total_price AS order_total", "lower(payment_method) AS payment_method",
        "event_timestamp", *_time_parts_sql(),
        f"{_item_value_sql('item', 'name', 'text')} AS item_name",
        f"{_item_value_sql('item', 'category', 'text')} AS item_category",
        f"{_item_value_sql('item', 'quantity', 'int')} AS quantity",
        f"{_item_value_sql('item', 'unit_price', 'money')} AS unit_price",
        f"{_item_value_sql('item', 'subtotal', 'money')} AS subtotal",
        "concat(event_id, '_', CAST(pos AS STRING)) AS line_item_id",
        "loaded_at", *carried,
    )


def basket_sales(bronze: DataFrame, place: str) -> DataFrame:
    return _latest(basket_lines(bronze, place), "line_item_id", basket_columns(place))


def food_sales(bronze: DataFrame) -> DataFrame:
    return basket_sales(bronze, "venue")


def gift_store_sales(bronze: DataFrame) -> DataFrame:
    return basket_sales(bronze, "store")


@dataclass(frozen=True)
class Versions:
    """All rows that a silver table chooses from: one per key, and per load that sent it.

    ``rows(*bronze tables, *carried)`` adds the bronze columns named in
    ``carried`` to the table's own.
    """

    sources: tuple[str, ...]
    rows: Callable[..., DataFrame]
    key: str
    columns: list[str]

    def newest_first(self) -> Window:
        """A window over the rows of a key that starts with the one the table keeps."""
        order = [F.col(c).desc_nulls_last() for c in version_order(self.key, self.columns)]
        return Window.partitionBy(self.key).orderBy(*order)


VERSIONS = {
    "stg_park_entry": Versions(("raw_park_entry",), park_entry_rows, "event_id", PARK_ENTRY_COLUMNS),
    "stg_hotel_checkin": Versions(("raw_hotel_checkin",), hotel_checkin_rows, "event_id", HOTEL_CHECKIN_COLUMNS),
    "stg_queue_entry": Versions(("raw_queue_entry",), queue_entry_rows, "event_id", QUEUE_ENTRY_COLUMNS),
    "stg_ticket_sales": Versions(("raw_ticket_sale_online", "raw_ticket_sale_gate"), ticket_sales_rows, "event_id", TICKET_SALES_COLUMNS),
    "stg_food_sales": Versions(
        ("raw_food_sale",), lambda bronze, *carried: basket_lines(bronze, "venue", *carried), "line_item_id", basket_columns("venue")),
    "stg_gift_store_sales": Versions(
        ("raw_gift_store_sale",), lambda bronze, *carried: basket_lines(bronze, "store", *carried), "line_item_id", basket_columns("store")),
}

# Shared by basket checks: convert one item member as the silver lines do.
item_value = _item_value
