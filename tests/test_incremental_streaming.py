"""Incremental laws (merge equals full rebuild, reruns add nothing) and stream restarts.

All events and messages here are made up for the tests.
"""

import datetime as dt
import os
import tempfile

from helpers import key, lake, ts
from pyspark.sql import functions as F
from parkflow.plans import bronze as B
from parkflow.plans import hourly as H
from parkflow.plans import incremental as I
from parkflow.plans import silver as S
from parkflow.plans.specs import QUEUE_ENTRY


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def queue_objects():
    objs = []
    for i in range(12):
        eid = f"q{i % 8}"
        when = f"2026-07-0{4 + (i % 3)}T1{i % 10}:00:00Z"
        modified = f"2026-07-0{4 + (i // 4)}T2{i % 4}:00:00Z"
        doc = {"event_type": "QUEUE_ENTRY", "event_id": eid, "guest_id": "g", "park": "p", "ride": "r",
               "wait_time_mins": 10 + i, "timestamp": when}
        objs.append((key("arrivals", "QUEUE_ENTRY", f"{eid}-{i}"), doc, modified))
    return objs


def test_merge_into_partitions_equals_full_rebuild(spark):
    bronze = B.bronze_table(lake(spark, queue_objects()), QUEUE_ENTRY).persist()
    full = S.queue_entry(bronze)
    cols = full.columns
    for cutoff in ("2026-07-04T22:30:00Z", "2026-07-05T21:00:00Z"):
        path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "stg_queue_entry")
        early = S.queue_entry(bronze.filter(F.col("loaded_at") <= F.lit(ts(cutoff))))
        late = S.queue_entry(bronze.filter(F.col("loaded_at") > F.lit(ts(cutoff))))
        I.merge_into_partitions(spark, path, early, "event_id", "event_date")
        merged = I.merge_into_partitions(spark, path, late, "event_id", "event_date")
        assert _rows(merged.select(*cols), cols) == _rows(full, cols)
        again = I.merge_into_partitions(spark, path, late, "event_id", "event_date")  # a replay changes nothing
        assert _rows(again.select(*cols), cols) == _rows(full, cols)
        # the DataFrame form gives the same rows
        assert _rows(I.merge_rows(early, late, "event_id"), cols) == _rows(full, cols)


def test_incremental_filter_takes_rows_after_mark(spark):
    bronze = B.bronze_table(lake(spark, queue_objects()), QUEUE_ENTRY)
    cutoff = ts("2026-07-05T21:00:00Z")
    target = S.queue_entry(bronze.filter(F.col("loaded_at") <= F.lit(cutoff)))
    mark = target.agg(F.max("loaded_at")).first()[0]
    got = I.after_mark(bronze, target, "loaded_at", "loaded_at")
    assert got.count() == bronze.filter(F.col("loaded_at") > F.lit(mark)).count()
    empty = target.limit(0)
    assert I.after_mark(bronze, empty, "loaded_at", "loaded_at").count() == bronze.count()


def test_hourly_load_reruns_add_nothing(spark):
    objs = []
    for i, (k, doc, modified) in enumerate(queue_objects()[:6]):
        folder_time = "2026-07-04T10:00:00Z" if i < 4 else "2026-07-04T13:00:00Z"
        objs.append((key("arrivals", "QUEUE_ENTRY", f"x{i}", folder_time), doc, modified))
    objs.append((key("arrivals", "QUEUE_ENTRY", "bad", "2026-07-04T10:00:00Z"), "{oops", "2026-07-04T10:00:01Z"))
    df = lake(spark, objs)
    warehouse = tempfile.mkdtemp(prefix="wh-")
    run = dt.datetime(2026, 7, 4, 11, 5, tzinfo=dt.timezone.utc)
    first = {r.table_name: r for r in H.load_topic_hour(spark, df, warehouse, "ARRIVALS", "2026-07-04", 10, as_of=run).collect()}
    q = first["raw_queue_entry"]
    assert q.files_matched == q.rows_loaded + q.rows_rejected == 5 and q.rows_rejected == 1
    second = {r.table_name: r for r in H.load_topic_hour(spark, df, warehouse, "arrivals", "2026-07-04", 10, as_of=run).collect()}
    assert second["raw_queue_entry"].rows_loaded == 0
    stored = spark.read.parquet(f"{warehouse}/raw/raw_queue_entry")
    assert stored.count() == q.rows_loaded
    assert stored.select(F.min("loaded_at")).first()[0] == dt.datetime(2026, 7, 4, 11, 5)
    try:
        H.load_topic_hour(spark, df, warehouse, "performances", "2026-07-04", 10)
        raise AssertionError("an unknown topic must be refused")
    except ValueError:
        pass


def _topic_folder(spark, rows, folder, name):
    """Add one topic-log file to ``folder`` (new files are what a file stream picks up)."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    cols = list(zip(*rows))
    table = pa.table({
        "topic": pa.array(cols[0], pa.string()),
        "kafka_partition": pa.array(cols[1], pa.int32()),
        "msg_offset": pa.array(cols[2], pa.int64()),
        "msg_key": pa.array([bytes(x) if x is not None else None for x in cols[3]], pa.binary()),
        "msg_value": pa.array([bytes(x) if x is not None else None for x in cols[4]], pa.binary()),
        "broker_ts": pa.array(cols[5], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _msg(off, value, broker, topic="park-arrivals", part=0):
    return (topic, part, off, bytearray(b"k"), bytearray(value.encode()) if value is not None else None, ts(broker))


def test_file_stream_loads_each_lake_file_once(spark):
    import json

    from parkflow.streaming import lake_files as LF

    lake_root = tempfile.mkdtemp(prefix="lake-files-")
    warehouse = tempfile.mkdtemp(prefix="wh-")
    ckpt = os.path.join(warehouse, "_ckpt")

    def put(hour, eid, body):
        folder = os.path.join(lake_root, f"arrivals/year=2026/month=07/day=04/hour={hour:02d}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"QUEUE_ENTRY_{eid}.json"), "w", encoding="utf-8") as f:
            f.write(body if isinstance(body, str) else json.dumps(body, indent=2))

    def doc(eid):
        return {"event_type": "QUEUE_ENTRY", "event_id": eid, "guest_id": "g", "park": "p", "ride": "r",
                "wait_time_mins": 12, "timestamp": "2026-07-04T15:00:00Z"}

    put(15, "a", doc("a"))
    put(15, "b", "{cut off")
    LF.load_new_lake_files(spark, lake_root, warehouse, ckpt, dt.datetime(2026, 7, 4, 16, 5))
    put(14, "c", doc("c"))  # a late file of an earlier hour
    LF.load_new_lake_files(spark, lake_root, warehouse, ckpt, dt.datetime(2026, 7, 4, 17, 5))
    LF.load_new_lake_files(spark, lake_root, warehouse, ckpt, dt.datetime(2026, 7, 4, 18, 5))  # nothing new
    rows = {r.event_id: r.loaded_at for r in spark.read.parquet(f"{warehouse}/raw/raw_queue_entry").collect()}
    assert rows == {"a": dt.datetime(2026, 7, 4, 16, 5), "c": dt.datetime(2026, 7, 4, 17, 5)}
    rejects = spark.read.parquet(f"{warehouse}/raw/_rejects").collect()
    assert [(r.reason, r.object_key.endswith("QUEUE_ENTRY_b.json")) for r in rejects] == [("unparseable", True)]


def test_two_hourly_runs_equal_one_full_build(spark, data_dir):
    from parkflow.plans import gold as G
    from parkflow.plans import warehouse as W

    root = f"{data_dir}/sf0.001"
    wh_root = tempfile.mkdtemp(prefix="wh-runs-")
    W.run_hour(spark, root, wh_root, dt.datetime(2026, 7, 1, 0, 5), land_messages=False)
    W.run_hour(spark, root, wh_root, dt.datetime(2027, 1, 1, 0, 5), land_messages=False)
    wh = W.Warehouse(spark, wh_root)
    full = {}
    for name, (inputs, model, _key) in W.SILVER_MODELS.items():
        full[name] = model(*[wh.table(t).drop("load_date") for t in inputs])
        cols = full[name].columns
        assert _rows(wh.table(name).select(*cols), cols) == _rows(full[name], cols), name
    dims = G.Dimensions(*(wh.table(n) for n in ("dim_park", "dim_ride", "dim_ticket_type", "dim_date")))
    for fact, source in W.FACT_SOURCES.items():
        want = G.build_fact(fact, full[source], dims)
        cols = want.columns
        assert _rows(wh.table(fact).select(*cols), cols) == _rows(want, cols), fact
