"""Ticket and attendance reports over whole folders against plain-Python pipelines."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from plain_rules import dimension_ids, silver_rows

from parkflow.jobs import reports
from parkflow.plans.specs import PARK_ENTRY, TICKET_SALE_GATE, TICKET_SALE_ONLINE


def _fields(spec):
    return [(f.column, f.json_key, f.kind, f.limit, f.required) for f in spec.fields]


def _load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ticket_revenue_daily_matches_plain_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lake = _load(root, "lake_objects")
    parks, tickets = dimension_ids(_load(root, "park_sites"), _load(root, "ticket_catalog"))
    cols = ["event_id", "order_id", "guest_id", "park", "gate", "ticket_type", "quantity", "unit_price",
            "total_price", "payment_method", "channel"]
    rows = silver_rows(lake, [("transactions", "TICKET_SALE_ONLINE", _fields(TICKET_SALE_ONLINE)),
                              ("transactions", "TICKET_SALE_GATE", _fields(TICKET_SALE_GATE))],
                       ["park", "gate", "ticket_type", "payment_method", "channel"], cols)
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if r["park"] not in parks or r["ticket_type"] not in tickets or r["event_date"].year != 2026:
            continue
        k = (parks[r["park"]], int(r["event_date"].strftime("%Y%m%d")), r["channel"], tickets[r["ticket_type"]])
        want[k][0] += 1
        want[k][1] += r["quantity"]
        want[k][2] += r["total_price"]
    got = {(r.park_id, r.date_id, r.channel, r.ticket_type_id): [r.sales, r.tickets, r.revenue]
           for r in reports.ticket_revenue_daily(spark, root).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hourly_attendance_matches_plain_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lake = _load(root, "lake_objects")
    parks, tickets = dimension_ids(_load(root, "park_sites"), _load(root, "ticket_catalog"))
    rows = silver_rows(lake, [("arrivals", "PARK_ENTRY", _fields(PARK_ENTRY))], ["park", "gate", "ticket_type"],
                       ["event_id", "guest_id", "park", "gate", "ticket_type"])
    want = defaultdict(lambda: [0, set()])
    for r in rows:
        if r["park"] not in parks or r["ticket_type"] not in tickets or r["event_date"].year != 2026:
            continue
        k = (parks[r["park"]], int(r["event_date"].strftime("%Y%m%d")), r["event_hour"])
        want[k][0] += 1
        want[k][1].add(r["guest_id"])
    got = {(r.park_id, r.date_id, r.event_hour): (r.entries, r.distinct_guests)
           for r in reports.hourly_park_attendance(spark, root).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hotel_checkins_daily_matches_plain_python(spark, data_dir, folder):
    from parkflow.plans.specs import HOTEL_CHECKIN

    root = f"{data_dir}/{folder}"
    rows = silver_rows(_load(root, "lake_objects"), [("arrivals", "HOTEL_CHECKIN", _fields(HOTEL_CHECKIN))],
                       ["resort", "room_type"], ["event_id", "reservation_id", "resort", "room_type", "party_size"])
    want = defaultdict(lambda: [0, 0, set()])
    for r in rows:
        cell = want[(r["resort"], r["event_date"])]
        cell[0] += 1
        cell[1] += r["party_size"]
        cell[2].add(r["reservation_id"])
    got = {(r.resort, r.event_date): (r.checkins, r.guests, r.reservations, round(r.avg_party_size, 9))
           for r in reports.hotel_checkins_daily(spark, root).collect()}
    assert got == {k: (v[0], v[1], len(v[2]), round(v[1] / v[0], 9)) for k, v in want.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ride_wait_summary_matches_plain_python(spark, data_dir, folder):
    from parkflow.plans.specs import QUEUE_ENTRY

    root = f"{data_dir}/{folder}"
    sites = _load(root, "park_sites")
    parks, _ = dimension_ids(sites, _load(root, "ticket_catalog"))
    kept = sorted((r for r in sites if r["site_kind"] == "ride" and r["park"] in parks), key=lambda r: r["list_pos"])
    rides = {r["site_name"]: i + 1 for i, r in enumerate(kept)}
    rows = silver_rows(_load(root, "lake_objects"), [("arrivals", "QUEUE_ENTRY", _fields(QUEUE_ENTRY))],
                       ["park", "ride"], ["event_id", "guest_id", "park", "ride", "wait_time_mins"])
    want = defaultdict(list)
    for r in rows:
        if r["park"] in parks and r["ride"] in rides and r["event_date"].year == 2026:
            want[(rides[r["ride"]], int(r["event_date"].strftime("%Y%m%d")))].append(r["wait_time_mins"])

    def category(w):
        return "short" if w < 15 else "medium" if w < 45 else "long"

    expected = {
        k: (len(w), round(sum(w) / len(w), 9), min(w), max(w),
            sum(category(x) == "short" for x in w), sum(category(x) == "medium" for x in w),
            sum(category(x) == "long" for x in w))
        for k, w in want.items()
    }
    got = {(r.ride_id, r.date_id): (r.queue_entries, round(r.avg_wait, 9), r.min_wait, r.max_wait, r.short_count,
                                    r.medium_count, r.long_count)
           for r in reports.ride_wait_summary(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_guest_daily_spend_matches_plain_python(spark, data_dir, folder):
    from decimal import Decimal

    from plain_rules import basket_lines

    from parkflow.plans.specs import FOOD_SALE, GIFT_STORE_SALE

    root = f"{data_dir}/{folder}"
    lake = _load(root, "lake_objects")
    cols = ["event_id", "order_id", "guest_id", "park", "gate", "ticket_type", "quantity", "unit_price",
            "total_price", "payment_method", "channel"]
    tickets = silver_rows(lake, [("transactions", "TICKET_SALE_ONLINE", _fields(TICKET_SALE_ONLINE)),
                                 ("transactions", "TICKET_SALE_GATE", _fields(TICKET_SALE_GATE))],
                          ["park", "gate", "ticket_type", "payment_method", "channel"], cols)
    zero = Decimal("0.00")
    want = defaultdict(lambda: [zero, zero, zero])
    for r in tickets:
        want[(r["guest_id"], r["event_date"])][0] += r["total_price"] or zero
    for slot, etype, place, spec in ((1, "FOOD_SALE", "venue", FOOD_SALE), (2, "GIFT_STORE_SALE", "store", GIFT_STORE_SALE)):
        for row in basket_lines(lake, etype, place, _fields(spec)).values():
            want[(row[2], row[8])][slot] += row[14] or zero
    got = {(r.guest_id, r.event_date): [r.ticket_spend, r.food_spend, r.gift_spend]
           for r in reports.guest_daily_spend(spark, root).collect()}
    assert got == dict(want)
    assert all(r.total_spend == r.ticket_spend + r.food_spend + r.gift_spend
               for r in reports.guest_daily_spend(spark, root).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_arrival_report_matches_plain_python(spark, data_dir, folder):
    import datetime as dt
    import math

    from plain_rules import check, next_load, routed

    from parkflow.jobs import incremental
    from parkflow.plans.specs import BRONZE_SPECS

    root = f"{data_dir}/{folder}"
    lake = _load(root, "lake_objects")
    want = {}
    for spec in BRONZE_SPECS:
        for o in lake:
            if not routed(o["object_key"], spec.prefix, spec.event_type):
                continue
            reason, v = check(_fields(spec), o["body"])
            if reason:
                continue
            ts = v["event_timestamp"]
            loaded = next_load(o["last_modified"].replace(tzinfo=None))
            regular = ts.replace(minute=0, second=0, microsecond=0) + dt.timedelta(minutes=65)
            lag = math.floor((loaded - ts).total_seconds() / 60)
            cell = want.setdefault((spec.event_type, ts.date()), [0, 0, None])
            cell[0] += 1
            cell[1] += loaded > regular
            cell[2] = lag if cell[2] is None else max(cell[2], lag)
    got = {(r.event_type, r.event_date): [r.row_count, r.late_rows, r.max_lag_minutes]
           for r in incremental.late_arrival_report(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_entry_to_first_queue_matches_plain_python(spark, data_dir, folder):
    from parkflow.plans.specs import QUEUE_ENTRY

    root = f"{data_dir}/{folder}"
    lake = _load(root, "lake_objects")
    entries = silver_rows(lake, [("arrivals", "PARK_ENTRY", _fields(PARK_ENTRY))], ["park", "gate", "ticket_type"],
                          ["event_id", "guest_id", "park", "gate", "ticket_type"])
    queues = silver_rows(lake, [("arrivals", "QUEUE_ENTRY", _fields(QUEUE_ENTRY))], ["park", "ride"],
                         ["event_id", "guest_id", "park", "ride", "wait_time_mins"])
    first = {}
    for r in entries:
        k = (r["guest_id"], r["event_date"])
        first[k] = min(first.get(k, r["event_timestamp"]), r["event_timestamp"])
    want = {}
    for k, t0 in first.items():
        later = [q["event_timestamp"] for q in queues
                 if (q["guest_id"], q["event_date"]) == k and q["event_timestamp"] >= t0]
        t1 = min(later) if later else None
        want[k] = (t0, t1, None if t1 is None else round((t1 - t0).total_seconds() / 60, 6))
    got = {(r.guest_id, r.event_date): (r.first_entry_at, r.first_queue_at,
                                        None if r.minutes_to_first_queue is None else round(r.minutes_to_first_queue, 6))
           for r in reports.entry_to_first_queue(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_basket_totals_matches_plain_python(spark, data_dir, folder):
    from decimal import ROUND_HALF_UP, Decimal

    from plain_rules import _desc_key, check, convert, next_load, routed

    from parkflow.jobs import quality
    from parkflow.plans.specs import FOOD_SALE, GIFT_STORE_SALE

    root = f"{data_dir}/{folder}"
    lake = _load(root, "lake_objects")
    want = {}
    for kind, etype, place, spec in (("food", "FOOD_SALE", "venue", FOOD_SALE),
                                     ("gift", "GIFT_STORE_SALE", "store", GIFT_STORE_SALE)):
        latest = {}
        for o in lake:
            if not routed(o["object_key"], "transactions", etype):
                continue
            reason, v = check(_fields(spec), o["body"])
            if reason:
                continue
            loaded = next_load(o["last_modified"].replace(tzinfo=None))
            rest = [v["order_id"], v["guest_id"], v["park"], v[place], v["total_price"], v["payment_method"],
                    o["object_key"]]
            key = _desc_key([loaded, v["event_timestamp"]] + rest)
            if v["event_id"] not in latest or key > latest[v["event_id"]][0]:
                latest[v["event_id"]] = (key, v)
        for eid, (_, v) in latest.items():
            items = v.get("items")
            if not isinstance(items, list):
                continue
            mismatches, total = 0, Decimal("0.00")
            for el in items:
                el = el if isinstance(el, dict) else {}
                q = convert("int", el["quantity"]) if el.get("quantity") is not None else None
                p = convert("money", el["unit_price"]) if el.get("unit_price") is not None else None
                s = convert("money", el["subtotal"]) if el.get("subtotal") is not None else None
                if q is None or p is None or s is None:
                    mismatches += 1
                    continue
                expected = (p * q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                total += expected
                mismatches += s != expected
            want[(eid, kind)] = (len(items), mismatches, total, v["total_price"], total == v["total_price"])
    got = {(r.event_id, r.sale_kind): (r.item_count, r.subtotal_mismatches, r.computed_total, r.sent_total,
                                       r.total_matches)
           for r in quality.basket_totals(spark, root).collect()}
    assert got == want
