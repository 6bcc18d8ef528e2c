"""Data tests that look only at changed partitions give the results of a full run."""

import datetime as dt
import glob
import os

from pyspark.sql.types import StructField, StructType

from parkflow.plans import incremental as I
from parkflow.plans import quality as Q
from parkflow.plans import tracked_tests as T
from parkflow.plans import warehouse as W

day = lambda n: None if n is None else dt.date(2026, 7, n)


def table_rows(spark, wh, name, partition, rows):
    """Rows of a stored table: the given columns, and null in all others."""
    schema = StructType([StructField(f.name, f.dataType) for f in wh.schemas[name]])
    whole = [[{**r, partition: day(r["day"])}.get(f.name) for f in schema] for r in rows]
    return spark.createDataFrame(whole, schema)


def queue(event, d, wait=5, category="short", guest="g"):
    return {"event_id": event, "day": d, "wait_time_mins": wait, "wait_category": category, "guest_id": guest}


def test_results_equal_a_full_run_after_any_change(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    sites = spark.createDataFrame([("p", "park")], "site_name string, site_kind string")
    tickets = spark.createDataFrame([("t",)], "ticket_type string")
    inputs = type("Catalogs", (), {"park_sites": sites, "ticket_catalog": tickets})
    now = dt.datetime(2026, 7, 9)

    def run():
        got = W.run_tests(spark, inputs, W.Warehouse(spark, root), now).collect()
        assert len(got) == 70
        return {r.test: tuple(r)[1:] for r in got}

    def full():
        return {r.test: tuple(r)[1:] for r in Q.data_test_suite(W.Warehouse(spark, root).table, sites, tickets).collect()}

    def failing(results):
        return {test: r[0] for test, r in results.items() if r[0]}

    wh = W.Warehouse(spark, root)
    assert failing(run()) == {}  # nothing is stored yet
    silver, raw = wh.path("core", "stg_queue_entry"), wh.path("raw", "raw_queue_entry")
    merge = lambda rows, deletes=None: I.merge_into_partitions(
        spark, silver, table_rows(spark, wh, "stg_queue_entry", "event_date", rows), "event_id", "event_date", deletes)
    append = lambda rows: table_rows(spark, wh, "raw_queue_entry", "load_date", rows).write.mode("append").partitionBy("load_date").parquet(raw)

    merge([queue("a", 1), queue("b", 2, None), queue("c", 3, category="endless"), queue("d", None, category="odd"), queue("x", 5), queue("x", 6)])
    append([queue("a", 1), queue("a", 1), queue("b", 1, guest=None)])
    first = run()
    assert first == full()
    assert failing(first) == {
        "not_null_stg_queue_entry_wait_time_mins": 1, "accepted_values_stg_queue_entry_wait_category": 2, "unique_stg_queue_entry_event_id": 1,
        "unique_raw_queue_entry_event_id": 1, "not_null_raw_queue_entry_guest_id": 1}

    # A repeat in another partition, one that goes away, a partition that is emptied, and a null that is mended.
    append([queue("b", 2), queue(None, 2), queue("n", 2)])
    merge([queue("b", 4, 7), queue("x", 5)], deletes=spark.createDataFrame([("d",)], "event_id string"))
    second = run()
    assert second == full()
    assert failing(second)["unique_raw_queue_entry_event_id"] == 2
    assert second["unique_stg_queue_entry_event_id"][0] == 0

    # Unreadable files with the same size and time show that unchanged partitions stay closed.
    [file] = glob.glob(f"{silver}/event_date=2026-07-01/*.parquet")
    state = os.stat(file)
    with open(file, "wb") as out:
        out.write(b"x" * state.st_size)
    os.utime(file, ns=(state.st_atime_ns, state.st_mtime_ns))
    merge([queue("new", 3, None)])
    third = failing(run())
    assert third == {**failing(second), "not_null_stg_queue_entry_wait_time_mins": 1}


def test_a_stopped_run_leaves_the_states_of_the_one_before(spark, tmp_path):
    folder = str(tmp_path)
    states = lambda run: spark.createDataFrame([(run, "t", "p", 1, "test", None, run)], T.STATE_COLUMNS)
    assert T.latest_states(spark, folder)[1] == 0
    states(1).write.parquet(f"{folder}/1")
    states(2).write.parquet(f"{folder}/0")
    assert [r.n for r in T.latest_states(spark, folder)[0].collect()] == [2]
    os.remove(f"{folder}/0/_SUCCESS")
    assert [r.n for r in T.latest_states(spark, folder)[0].collect()] == [1]
