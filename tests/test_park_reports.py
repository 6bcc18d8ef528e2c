"""Ticket matches and the daily scorecard against plain searches and totals."""

import datetime as dt
import random

import pytest

from parkflow.jobs import reports
from parkflow.operators.asof import latest_before
from parkflow.plans.model import ParkModel


def test_latest_before_equals_searching_all_rows(spark):
    rng = random.Random(21)
    at = lambda: dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randint(0, 400)) if rng.random() < 0.97 else None
    who = lambda: rng.choice(["busy", "busy", "a", "b", None])
    schema = "id string, k string, t timestamp"
    left = [(f"l{i}", who(), at()) for i in range(400)]
    right = [(f"r{i}", who(), at()) for i in range(300)]
    got = latest_before(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["k"], "t", "id", span_seconds=86_400)
    best = {}
    for i, k, t in left:
        earlier = [r for r in right if k and t and r[1] == k and r[2] and r[2] <= t]
        best[i] = max(earlier, key=lambda r: (r[2], r[0]))[0] if earlier else None
    assert {r.id: r.match and r.match.id for r in got.collect()} == best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_entry_ticket_match(spark, data_dir, folder):
    model = ParkModel(spark, f"{data_dir}/{folder}")
    entries, sales = model.stg_park_entry.collect(), model.stg_ticket_sales.collect()
    got = {r.event_id: (r.sale_event_id, r.channel, r.sold_at) for r in reports.entry_ticket_match(spark, f"{data_dir}/{folder}").collect()}
    assert len(got) == len(entries)
    for e in entries:
        earlier = [s for s in sales if (s.guest_id, s.park, s.ticket_type) == (e.guest_id, e.park, e.ticket_type)
                   and None not in (s.guest_id, s.park, s.ticket_type) and s.event_timestamp <= e.event_timestamp]
        best = max(earlier, key=lambda s: (s.event_timestamp, s.event_id), default=None)
        assert got[e.event_id] == ((best.event_id, best.channel, best.event_timestamp) if best else (None, None, None))


def test_scorecard_adds_up_to_the_facts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    model = ParkModel(spark, root)
    rows = reports.park_daily_scorecard(spark, root).collect()
    assert len({(r.park_id, r.date_id) for r in rows}) == len(rows)
    entries, queues = model.fact("fact_park_entry").collect(), model.fact("fact_queue_entry").collect()
    total = reports.revenue_rollup(spark, root).collect()
    assert sum(r.entries for r in rows) == len(entries)
    assert sum(r.revenue for r in rows) == max(r.revenue for r in total)
    for r in rows:
        here = [e for e in entries if (e.park_id, e.date_id) == (r.park_id, r.date_id)]
        waits = [q.wait_time_mins for q in queues if (q.park_id, q.date_id) == (r.park_id, r.date_id)]
        guests = len({e.guest_id for e in here})
        assert (r.entries, r.guests, r.queue_entries) == (len(here), guests, len(waits))
        assert r.avg_wait == (pytest.approx(sum(waits) / len(waits)) if waits else None)
        assert r.revenue_per_guest == (pytest.approx(float(r.revenue) / guests) if guests else None)
