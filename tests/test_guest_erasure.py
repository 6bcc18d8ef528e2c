"""Erased guests are gone from every table, and a rebuild does not bring them back.  All guests and events are made up for the test."""

from decimal import Decimal

from helpers import key, lake

from parkflow.plans import warehouse as W
from parkflow.plans.compaction import compact_lake, stored_lake
from parkflow.plans.erasure import erase_guests
from parkflow.plans.model import ParkModel


def queue(eid, guest):
    return {"event_id": eid, "guest_id": guest, "park": "p1", "ride": "r1", "wait_time_mins": 5, "timestamp": "2026-07-04T15:00:00Z"}


def food(eid, guest):
    items = [{"name": n, "category": "drink", "quantity": 1, "unit_price": 2.0, "subtotal": 2.0} for n in ("tea", "milk")]
    return {"event_id": eid, "order_id": "o", "guest_id": guest, "park": "p1", "venue": "v", "items": items, "total_price": 4.0,
            "payment_method": "cash", "timestamp": "2026-07-05T15:00:00Z"}


def test_erased_guests_stay_gone(spark, tmp_path):
    at, root = "2026-07-05T15:10:00Z", f"{tmp_path}/in"
    bodies = {"a": queue("a", "g1"), "b": queue("b", "g10"), "number": queue("c", 77), "escaped": '{"guest_id": "g\\u0031"}', "array": [queue("d", "g1")],
              "broken": '{"guest_id": "g1", ', "mention": '{"note": "g1 came"}'}
    objects = [(key("arrivals", "QUEUE_ENTRY", name), body, at) for name, body in bodies.items()]
    objects += [(key("transactions", "FOOD_SALE", g, "2026-07-05T15:00:00Z"), food(f"f{g}", g), at) for g in ("g1", "g2")]
    sites = "site_name string, site_kind string, park string, site_type string, timezone string, list_pos bigint"
    tickets = "ticket_type string, price_tier string, base_price decimal(10,2), price_variance decimal(10,2), list_pos bigint"
    tables = {
        "lake_objects": lake(spark, objects),
        "guest_csv_lines": spark.createDataFrame([("f", n, t) for n, t in enumerate(["guest_id", "g1,A", "g2,B", "77,C"], 1)],
                                                 "file_name string, line_no int, line_text string"),
        "park_sites": spark.createDataFrame([("p1", "park", "p1", None, None, 1), ("r1", "ride", "p1", None, None, 2)], sites),
        "ticket_catalog": spark.createDataFrame([("day", "low", Decimal(50), None, 1)], tickets)}
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    wh, joined = W.Warehouse(spark, f"{tmp_path}/wh"), f"{tmp_path}/lake"
    compact_lake(tables["lake_objects"], joined)
    W.build_all(ParkModel(spark, root, shared_scan=True), wh)

    def erase(*ids):
        return {r.table_name: (r.rows_before, r.rows_erased) for r in erase_guests(spark, wh, joined, ids).collect()}

    assert all(gone == 0 for _, gone in erase("nobody").values())
    first = erase("g1", "77")
    assert len(first) == 18 and {t: n for t, n in first.items() if n[0]} == {
        "lake_objects": (9, 6), "guests": (3, 2), "raw_queue_entry": (3, 2), "stg_queue_entry": (3, 2), "fact_queue_entry": (3, 2),
        "raw_food_sale": (2, 1), "stg_food_sales": (4, 2), "fact_food_sale": (4, 2)}
    assert {r.event_id for r in wh.table("event_header").collect()} == {"b", "fg2"}
    again = erase("g1", "77")
    assert all(again[t] == (before - gone, 0) for t, (before, gone) in first.items())
    stored_lake(spark, joined).select("object_key", "body", "size_bytes", "last_modified").write.mode("overwrite").parquet(f"{tmp_path}/in2/lake_objects.parquet")
    rebuilt = ParkModel(spark, f"{tmp_path}/in2")
    assert [r.guest_id for r in rebuilt.stg_queue_entry.collect()] == ["g10"] and {r.guest_id for r in rebuilt.stg_food_sales.collect()} == {"g2"}
