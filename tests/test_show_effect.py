"""Queue entries around shows, against a loop over all performances and entries."""

import datetime as dt

from parkflow.plans import schedule as Sch
from parkflow.plans.model import ParkModel


def test_show_effect_equals_searching_all_entries(spark, data_dir):
    m = ParkModel(spark, f"{data_dir}/sf0.001")
    perf = Sch.performances(m.inputs.show_schedule)
    # Made-up performances: one ends before it starts, one spans days, one is in a park without rides.
    odd = [("bad", "Odd", "show", "p", 12, 11), ("long", "Odd", "show", "lumen_harbor", 12, 80), ("none", "Odd", "show", "nowhere", 1, 2)]
    day = dt.datetime(2026, 7, 4)
    extra = spark.createDataFrame([(i, n, t, p, day + dt.timedelta(hours=a), day + dt.timedelta(hours=b)) for i, n, t, p, a, b in odd],
                                  "performance_id string, show_name string, type string, park string, scheduled_start timestamp, scheduled_end timestamp")
    perf = perf.unionByName(extra, allowMissingColumns=True)
    entries = [(r.park, r.event_timestamp, r.wait_time_mins) for r in m.stg_queue_entry.collect()]
    want = {}
    for p in perf.collect():
        if p.scheduled_end > p.scheduled_start:
            count, before, during = want.get((p.park, p.show_name, p.type), (0, [], []))
            lead = p.scheduled_start - dt.timedelta(hours=1)
            before = before + [w for park, at, w in entries if park == p.park and lead <= at < p.scheduled_start]
            during = during + [w for park, at, w in entries if park == p.park and p.scheduled_start <= at < p.scheduled_end]
            want[(p.park, p.show_name, p.type)] = (count + 1, before, during)
    mean = lambda waits: sum(waits) / len(waits) if waits else None
    got = {tuple(r[:3]): tuple(r[3:]) for r in Sch.show_queue_effect(perf, m.stg_queue_entry).collect()}
    assert got == {k: (n, len(b), len(d), mean(b), mean(d)) for k, (n, b, d) in want.items()}
    assert sum(v[1] + v[2] for v in got.values()) > 0 and ("nowhere", "Odd", "show") in got
