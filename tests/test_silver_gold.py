"""Silver deduplication and flattening, gold lookups, and reports against brute force.

All events here are made up for the tests.
"""

from collections import defaultdict
from decimal import Decimal

from helpers import key, lake, ts
from pyspark.sql import functions as F

from parkflow.plans import bronze as B
from parkflow.plans import dimensions as D
from parkflow.plans import gold as G
from parkflow.plans import reports as R
from parkflow.plans import silver as S
from parkflow.plans.specs import FOOD_SALE, QUEUE_ENTRY


def queue(eid, wait, when="2026-07-04T15:00:00Z", ride="Foghorn_Drop", park="lumen_harbor"):
    return {"event_type": "QUEUE_ENTRY", "event_id": eid, "guest_id": "g_1", "park": park, "ride": ride,
            "wait_time_mins": wait, "timestamp": when}


def test_queue_latest_load_and_categories(spark):
    objs = [
        (key("arrivals", "QUEUE_ENTRY", "a") + "1", queue("a", 14), "2026-07-04T15:00:01Z"),
        (key("arrivals", "QUEUE_ENTRY", "a") + "2", queue("a", 15), "2026-07-04T17:00:01Z"),  # later load wins
        (key("arrivals", "QUEUE_ENTRY", "b"), queue("b", 44), "2026-07-04T15:00:01Z"),
        (key("arrivals", "QUEUE_ENTRY", "c"), queue("c", 45), "2026-07-04T15:00:01Z"),
        (key("arrivals", "QUEUE_ENTRY", "d"), queue("d", 14, when="2026-12-31T23:59:59Z"), "2026-07-04T15:00:01Z"),
    ]
    # Keys must end in .json to be routed.
    objs = [(k if k.endswith(".json") else k + ".json", b, m) for k, b, m in objs]
    bronze = B.bronze_table(lake(spark, objs), QUEUE_ENTRY)
    rows = {r.event_id: r for r in S.queue_entry(bronze).collect()}
    assert rows["a"].wait_time_mins == 15 and rows["a"].wait_category == "medium"
    assert rows["b"].wait_category == "medium" and rows["c"].wait_category == "long"
    assert rows["a"].ride == "foghorn_drop"
    assert rows["d"].event_date.isoformat() == "2026-12-31" and rows["d"].event_hour == 23
    assert S.wait_category(F.lit(None)) is not None


def test_tie_on_loaded_at_is_deterministic(spark):
    rows = [("e1", "g", "p", "gate_b", "t", ts("2026-07-04T15:00:00Z"), ts("2026-07-04T16:05:00Z"), "k1"),
            ("e1", "g", "p", "gate_a", "t", ts("2026-07-04T15:00:00Z"), ts("2026-07-04T16:05:00Z"), "k2")]
    df = spark.createDataFrame(rows, "event_id string, guest_id string, park string, gate string, ticket_type string, "
                                     "event_timestamp timestamp, loaded_at timestamp, s3_file_name string")
    (row,) = S.park_entry(df).collect()
    assert row.gate == "gate_b"  # greatest remaining column in column order


def food(eid, items, when="2026-07-04T15:00:00Z", total=10.0):
    return {"event_type": "FOOD_SALE", "event_id": eid, "order_id": "o", "guest_id": "g_1", "park": "Lumen_Harbor",
            "venue": "Chowder_House", "items": items, "total_price": total, "payment_method": "CASH", "timestamp": when}


def item(name, q=1, p=2.5, sub=None):
    return {"name": name, "category": "snack", "quantity": q, "unit_price": p,
            "subtotal": round(p * q, 2) if sub is None else sub}


def test_baskets_flatten_and_resend_keeps_trailing_lines(spark):
    objs = [
        (key("transactions", "FOOD_SALE", "s1"), food("s1", [item("churro"), item("Crème", 2), item("tea")]),
         "2026-07-04T15:00:01Z"),
        (key("transactions", "FOOD_SALE", "s1x"), food("s1", [item("churro", 3), item("Crème", 2)]),
         "2026-07-04T18:00:01Z"),
        (key("transactions", "FOOD_SALE", "s2"), food("s2", []), "2026-07-04T15:00:01Z"),
        (key("transactions", "FOOD_SALE", "s3"), food("s3", None), "2026-07-04T15:00:01Z"),
        (key("transactions", "FOOD_SALE", "s4"), food("s4", [item("x", "abc", sub=1.0)]), "2026-07-04T15:00:01Z"),
    ]
    bronze = B.bronze_table(lake(spark, objs), FOOD_SALE)
    assert bronze.count() == 5  # one bronze row per loaded file, whatever the basket holds
    lines = {r.line_item_id: r for r in S.food_sales(bronze).collect()}
    assert set(lines) == {"s1_0", "s1_1", "s1_2", "s4_0"}
    assert lines["s1_0"].quantity == 3  # replaced by the later load
    assert lines["s1_2"].item_name == "tea"  # trailing line of the longer basket stays
    assert lines["s1_1"].item_name == "Crème"  # item names keep case
    assert lines["s1_0"].park == "lumen_harbor" and lines["s1_0"].payment_method == "cash"
    assert lines["s4_0"].quantity is None
    assert lines["s1_0"].subtotal == Decimal("7.50")


def test_facts_drop_unmatched_rows_and_report_them(spark):
    sites = spark.createDataFrame(
        [("lumen_harbor", "park", "lumen_harbor", None, None, 1), ("ridge", "park", "ridge", None, "America/Denver", 2),
         ("foghorn_drop", "ride", "lumen_harbor", "thrill", None, 3), ("tide", "ride", "ridge", None, None, 4)],
        "site_name string, site_kind string, park string, site_type string, timezone string, list_pos bigint",
    )
    parks = D.dim_park(sites)
    assert {(r.park_id, r.park_name, r.timezone) for r in parks.collect()} == {
        (1, "lumen_harbor", "America/New_York"), (2, "ridge", "America/Denver")}
    dims = G.Dimensions(parks, D.dim_ride(sites, parks), parks.limit(0), D.dim_date(spark))
    silver = spark.createDataFrame(
        [("e1", "g", "lumen_harbor", "foghorn_drop", 10, "short", ts("2026-07-04T15:00:00Z")),
         ("e2", "g", "ridge", "foghorn_drop", 10, "short", ts("2026-07-04T15:00:00Z")),  # ride of another park: kept
         ("e3", "g", "lumen_harbor ", "foghorn_drop", 10, "short", ts("2026-07-04T15:00:00Z")),
         ("e4", "g", "lumen_harbor", "nope", 10, "short", ts("2026-07-04T15:00:00Z")),
         ("e5", "g", "lumen_harbor", "foghorn_drop", 10, "short", ts("2027-01-01T00:00:00Z"))],
        "event_id string, guest_id string, park string, ride string, wait_time_mins int, wait_category string, "
        "event_timestamp timestamp",
    ).select("*", *S.event_time_parts(), F.col("event_timestamp").alias("loaded_at"), F.lit("f").alias("s3_file_name"))
    fact = G.build_fact("fact_queue_entry", silver, dims)
    got = {r.event_id: (r.park_id, r.ride_id, r.date_id) for r in fact.collect()}
    assert got == {"e1": (1, 1, 20260704), "e2": (2, 1, 20260704)}
    un = {r.row_key: r.missing for r in G.unmatched_rows("fact_queue_entry", silver, dims).collect()}
    assert un == {"e3": "park", "e4": "ride", "e5": "date"}
    assert fact.count() + len(un) == silver.count()


def test_item_revenue_matches_brute_force(spark):
    rows = [("food", 1, 20260704, "churro", 2, Decimal("5.00")), ("food", 1, 20260704, "churro", 1, Decimal("2.50")),
            ("food", 1, 20260704, "Churro", 1, Decimal("2.50")), ("food", 2, 20260705, "tea", None, None),
            ("gift", 1, 20260704, "mug", 1, Decimal("17.25"))]
    schema = "k string, park_id int, date_id int, item_name string, quantity int, subtotal decimal(10,2)"
    df = spark.createDataFrame(rows, schema)
    out = R.item_revenue(df.filter("k = 'food'").drop("k"), df.filter("k = 'gift'").drop("k"))
    got = {(r.sale_kind, r.park_id, r.date_id, r.item_name): (r.units, r.revenue, r.line_count) for r in out.collect()}
    want = defaultdict(lambda: [None, None, 0])
    for k, p, d, name, q, sub in rows:
        cell = want[(k, p, d, name)]
        cell[0] = q if cell[0] is None else cell[0] + (q or 0)
        cell[1] = sub if cell[1] is None else cell[1] + (sub or 0)
        cell[2] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_revenue_rollup_levels(spark):
    dates = D.dim_date(spark)
    t = spark.createDataFrame([(1, 20260704, Decimal("10.00")), (2, 20260801, Decimal("5.00"))],
                              "park_id int, date_id int, total_price decimal(10,2)")
    f = spark.createDataFrame([(1, 20260704, Decimal("1.00"))], "park_id int, date_id int, subtotal decimal(10,2)")
    g = f.limit(0)
    out = {(r.grouping_level, r.park_id, r.month_num, r.revenue_stream): r.revenue
           for r in R.revenue_rollup(t, f, g, dates).collect()}
    assert out[(0, 1, 7, "ticket")] == Decimal("10.00")
    assert out[(1, 1, 7, None)] == Decimal("11.00")
    assert out[(2, 1, None, None)] == Decimal("11.00")
    assert out[(3, None, None, None)] == Decimal("16.00")


def test_gate_peak_prefers_earliest_quarter(spark):
    times = ["2026-07-04T15:01:00Z", "2026-07-04T15:02:00Z", "2026-07-04T15:31:00Z", "2026-07-04T15:44:59Z"]
    df = spark.createDataFrame([(1, "g", 20260704, ts(x)) for x in times],
                               "park_id int, gate string, date_id int, event_timestamp timestamp")
    (r,) = R.gate_peak_quarter_hours(df).collect()
    assert r.peak_entries == 2 and r.peak_start == ts("2026-07-04T15:00:00Z")
