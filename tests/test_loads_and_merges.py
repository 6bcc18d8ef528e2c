"""Loads give every row an id of its own, report what failed, and merges open only the partitions they need."""

import datetime as dt
import glob
import tempfile

import pytest
from helpers import key, lake

from parkflow.plans import bronze as B
from parkflow.plans import hourly as H
from parkflow.plans import incremental as I
from parkflow.sources.files import export_csv


def entry(i, kind="PARK_ENTRY"):
    # Made-up events.
    body = {"event_type": kind, "event_id": f"e{i}", "guest_id": "g", "park": "p", "gate": "a", "ticket_type": "t", "ride": "r",
            "wait_time_mins": 5, "timestamp": "2026-07-04T15:01:00Z"}
    return key("arrivals", kind, f"e{i}"), body, f"2026-07-04T15:{i:02d}:30Z"


def load(spark, objects, folder, **options):
    report = H.load_topic_hour(spark, lake(spark, objects), folder, "arrivals", "2026-07-04", 15, **options)
    return {r.table_name: (r.rows_loaded, r.status) for r in report.collect()}


def test_ids_never_repeat_and_a_failed_table_is_reported(spark, monkeypatch):
    folder, objects = tempfile.mkdtemp(), [entry(i) for i in range(9)] + [entry(20, "QUEUE_ENTRY")]
    assert load(spark, objects[:5], folder)["raw_park_entry"] == (5, "loaded")
    append = B.append_bronze

    def failing(rows, path, since=None):
        if path.endswith("raw_queue_entry"):
            raise RuntimeError("planted failure")
        return append(rows, path, since)

    monkeypatch.setattr(B, "append_bronze", failing)
    with pytest.raises(H.LoadFailed):
        load(spark, objects, folder)
    monkeypatch.setattr(B, "append_bronze", append)
    assert load(spark, objects, folder) == {"raw_park_entry": (0, "loaded"), "raw_hotel_checkin": (0, "loaded"), "raw_queue_entry": (1, "loaded")}
    rows = spark.read.parquet(f"{folder}/raw/raw_park_entry").select("raw_id", "event_id").collect()
    assert sorted(r.event_id for r in rows) == [f"e{i}" for i in range(9)]
    assert sorted(r.raw_id for r in rows) == [*range(9)]


def test_a_lake_load_reports_failures_and_counts_as_a_dry_run_does(spark, monkeypatch):
    folder = tempfile.mkdtemp()
    broken = (key("arrivals", "PARK_ENTRY", "x"), "{", "2026-07-04T15:01:30Z")
    objects = lake(spark, [entry(i) for i in range(3)] + [entry(20, "QUEUE_ENTRY"), broken])
    counts = lambda report: {r.table_name: tuple(r)[1:] for r in report.collect()}
    append = B.append_bronze

    def failing(rows, path, since=None):
        if path.endswith("raw_queue_entry"):
            raise RuntimeError("planted failure")
        return append(rows, path, since)

    monkeypatch.setattr(B, "append_bronze", failing)
    with pytest.raises(H.LoadFailed):
        H.load_lake(spark, objects, tempfile.mkdtemp())
    first = counts(H.load_lake(spark, objects, folder, raise_on_failure=False))
    assert first == {**counts(B.load_report(objects)), "raw_queue_entry": (1, 0, 0, "failed")}
    assert first["raw_park_entry"] == (4, 3, 1, "loaded")
    monkeypatch.undo()
    # The next load takes only what failed, and the one after it nothing.
    second = counts(H.load_lake(spark, objects, folder))
    assert {t: r for t, r in second.items() if r[0]} == {"raw_queue_entry": (1, 1, 0, "loaded")}
    assert not any(r[0] for r in counts(H.load_lake(spark, objects, folder)).values())
    assert not any(r[0] for r in counts(H.load_lake(spark, objects.limit(0), tempfile.mkdtemp())).values())
    assert spark.read.parquet(f"{folder}/raw/raw_park_entry").count() == 3


def test_a_stopped_write_never_gives_its_ids_again(spark, monkeypatch):
    folder = tempfile.mkdtemp()
    load(spark, [entry(0)], folder)
    monkeypatch.setattr(B, "append_rejects", lambda *_: 1 / 0)
    assert load(spark, [entry(0), entry(1)], folder, raise_on_failure=False)["raw_park_entry"] == (0, "failed")
    monkeypatch.undo()
    load(spark, [entry(i) for i in range(4)], folder)
    ids = [r.raw_id for r in spark.read.parquet(f"{folder}/raw/raw_park_entry").collect()]
    assert len(ids) == len(set(ids)) == 4


def test_a_merge_opens_only_partitions_that_hold_its_keys(spark):
    path = f"{tempfile.mkdtemp()}/table"
    day = lambda d: dt.date(2026, 7, d)
    rows = lambda *r: spark.createDataFrame(list(r), "id string, day date, n int")
    I.merge_into_partitions(spark, path, rows(*[(f"k{d}", day(d), d) for d in range(1, 8)], ("none", None, 0)), "id", "day")
    # An unreadable file shows that its partition is not opened.
    for d in (1, 2, 3, 4):
        [file] = glob.glob(f"{path}/day=2026-07-0{d}/*.parquet")
        good = open(file, "rb").read()
        open(file, "wb").write(b"broken")
        if d == 4:
            with pytest.raises(Exception, match="(?i)parquet|file"):
                I.merge_into_partitions(spark, path, rows(("k4", day(5), 50)), "id", "day")
            open(file, "wb").write(good)
    I.merge_into_partitions(spark, path, rows(("k4", day(5), 40), ("new", day(6), 60)), "id", "day")
    I.merge_into_partitions(spark, path, rows(("none", day(7), 70)), "id", "day")
    left = spark.read.schema("id string, n int, day date").parquet(path).filter("day > '2026-07-03' or day is null").collect()
    assert sorted((r.id, r.day.day, r.n) for r in left) == [("k4", 5, 40), ("k5", 5, 5), ("k6", 6, 6), ("k7", 7, 7), ("new", 6, 60), ("none", 7, 70)]


def test_csv_keeps_spaces(spark):
    path = f"{tempfile.mkdtemp()}/out"
    export_csv(spark.createDataFrame([(" padded ", 1)], "name string, n int"), path, ["n"])
    [file] = glob.glob(f"{path}/*.csv")
    assert open(file, newline="").read() == "NAME,N\n padded ,1\n"
