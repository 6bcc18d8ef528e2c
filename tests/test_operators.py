"""Operators against brute-force versions on small rows that include odd cases."""

import datetime as dt
import random

import numpy as np
from helpers import ts
from pyspark.sql import functions as F

from parkflow.operators.sequence import with_sequence
from parkflow.operators.sessions import sessionize
from parkflow.plans import analytics as A
from parkflow.plans import schedule as Sch


def test_sequence_is_dense_and_ordered(spark):
    rnd = random.Random(3)
    rows = [(f"p{rnd.randint(0, 50):03d}", rnd.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, pos int").repartition(7)
    out = with_sequence(df, ["k", "pos"], "id").collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, 501))
    by_id = sorted(out, key=lambda r: r.id)
    assert [(r.k, r.pos) for r in by_id] == sorted(rows)


def brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t, eid, park in events:
        by_key.setdefault(k, []).append((t, eid, park))
    for k, evs in by_key.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if (e[0] - cur[-1][0]) > dt.timedelta(minutes=gap):
                out.append((k, cur[0][0], cur[-1][0], len(cur), cur[0][2]))
                cur = [e]
            else:
                cur.append(e)
        out.append((k, cur[0][0], cur[-1][0], len(cur), cur[0][2]))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    base = ts("2026-07-04T12:00:00Z")
    rnd = random.Random(5)
    events = []
    for i in range(400):
        g = "hot" if i % 3 else f"g{i % 7}"  # one guest holds most events
        minute = rnd.choice([0, 10, 29, 30, 31, 45, 59, 60, 61, 90, 200]) + rnd.randint(0, 600)
        events.append((g, base + dt.timedelta(minutes=minute), f"e{i:04d}", rnd.choice(["a", "b"])))
    # exactly 30 minutes apart stays in one session; 30m 1s starts a new one
    events += [("edge", base, "x1", "p"), ("edge", base + dt.timedelta(minutes=30), "x2", "q"),
               ("edge", base + dt.timedelta(minutes=60, seconds=1), "x3", "r")]
    df = spark.createDataFrame(events, "guest_id string, event_timestamp timestamp, event_id string, park string")
    got = sorted(tuple(r) for r in sessionize(df, "guest_id", "event_timestamp", 30, "event_id", "park").collect())
    assert got == brute_sessions(events, 30)


def test_ride_rank_matches_power_iteration(spark):
    rides = ["a", "b", "c", "d"]
    rows = []
    t0 = ts("2026-07-04T12:00:00Z")
    seq = {"g1": "abcab", "g2": "bca", "g3": "aab", "g4": "d"}
    for g, s in seq.items():
        for i, r in enumerate(s):
            rows.append((g, f"{g}-{i}", r, t0 + dt.timedelta(minutes=50 * i)))
    df = spark.createDataFrame(rows, "guest_id string, event_id string, ride string, event_timestamp timestamp")
    df = df.withColumn("event_date", F.to_date("event_timestamp"))
    got = {r.ride: r for r in A.ride_rank(df).collect()}
    n = len(rides)
    w = np.zeros((n, n))
    for s in seq.values():
        for x, y in zip(s, s[1:]):
            if x != y:
                w[rides.index(x), rides.index(y)] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    while True:
        d = r[out == 0].sum()
        flow = np.array([sum(r[a] * w[a, b] / out[a] for a in range(n) if out[a] > 0) for b in range(n)])
        nxt = 0.15 / n + 0.85 * (flow + d / n)
        change = np.abs(nxt - r).sum()
        r = nxt
        if change < 1e-10:
            break
    for i, name in enumerate(rides):
        assert abs(got[name].rank - r[i]) < 1e-8
        assert got[name].out_weight == out[i] and got[name].in_weight == w[:, i].sum()


def test_venue_overlaps_match_brute_force(spark):
    rnd = random.Random(9)
    base = ts("2026-07-04T12:00:00Z")
    perf = []
    for i in range(60):
        start = base + dt.timedelta(minutes=rnd.randint(0, 600))
        end = start + dt.timedelta(minutes=rnd.choice([-10, 0, 30, 60, 95, 300]))
        perf.append((f"perf_{i:03d}", "p", rnd.choice(["v1", "v2"]), start, end))
    perf.append(("perf_900", "p", "v1", base, base + dt.timedelta(minutes=60)))
    perf.append(("perf_901", "p", "v1", base + dt.timedelta(minutes=60), base + dt.timedelta(minutes=90)))  # touching
    df = spark.createDataFrame(perf, "performance_id string, park string, venue string, scheduled_start timestamp, "
                                     "scheduled_end timestamp")
    got = sorted((r.performance_id_a, r.performance_id_b, round(r.overlap_minutes, 6))
                 for r in Sch.venue_overlaps(df).collect())
    want = []
    valid = [p for p in perf if p[4] > p[3]]
    for a in valid:
        for b in valid:
            if a[0] < b[0] and a[1:3] == b[1:3] and a[3] < b[4] and b[3] < a[4]:
                want.append((a[0], b[0], round((min(a[4], b[4]) - max(a[3], b[3])).total_seconds() / 60, 6)))
    assert got == sorted(want)


def test_basket_pairs_match_brute_force(spark):
    lines = [("s1", "a"), ("s1", "b"), ("s1", "c"), ("s1", "a"), ("s2", "b"), ("s2", "a"), ("s3", "c"),
             ("s4", None), ("s5", "A")]
    df = spark.createDataFrame(lines, "event_id string, item_name string")
    got = {(r.item_a, r.item_b): (r.baskets, r.support) for r in A.basket_item_pairs(df, "food").collect()}
    baskets = {}
    for e, i in lines:
        baskets.setdefault(e, set())
        if i is not None:
            baskets[e].add(i)
    want = {}
    for items in baskets.values():
        for a in items:
            for b in items:
                if a < b:
                    want[(a, b)] = want.get((a, b), 0) + 1
    assert got == {k: (v, v / len(baskets)) for k, v in want.items()}


def test_heavy_guests_threshold(spark):
    rows = [("kiosk", f"e{i}") for i in range(30)] + [(f"g{i}", f"x{i}") for i in range(170)]
    df = spark.createDataFrame(rows, "guest_id string, event_id string")
    got = {r.guest_id: r.share for r in A.heavy_guests(df).collect()}
    assert got == {"kiosk": 30 / 200}


def test_approx_distinct_guests_error_bound(spark):
    rows = [("big", "2026-07-04", f"g{i}") for i in range(20000)] + [("big", "2026-07-04", "g1")] * 50
    rows += [("tiny", "2026-07-04", g) for g in ("a", "b", "c", "a")] + [("one", "2026-07-05", "z")]
    df = spark.createDataFrame(rows, "park string, d string, guest_id string").withColumn("event_date", F.to_date("d"))
    got = {r.park: r.approx_guests for r in A.approx_distinct_guests(df).collect()}
    assert got["tiny"] == 3 and got["one"] == 1
    assert abs(got["big"] - 20000) / 20000 <= 0.05


def test_sequence_keeps_every_row_of_a_large_input(spark):
    df = spark.range(300_000).select((F.hash("id") % 1000).alias("k"), "id").repartition(7)
    got = with_sequence(df, ["k"], "n").agg(F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n"), F.countDistinct("id")).first()
    assert tuple(got) == (300_000, 300_000, 1, 300_000, 300_000)
