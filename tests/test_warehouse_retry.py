"""Merges leave nothing stale, and an hourly run can stop anywhere and be repeated."""

import datetime as dt

import pytest
from helpers import key, lake
from pyspark.sql import functions as F

from parkflow.plans import bronze as B
from parkflow.plans import catalog
from parkflow.plans import incremental as I
from parkflow.plans import warehouse as W
from parkflow.sources.inputs import Inputs

SCHEMA = "id string, day date, v int"


def test_merge_empties_partitions(spark, tmp_path):
    day = lambda n: dt.date(2026, 1, n)
    path = str(tmp_path / "t")
    rows = lambda *r: spark.createDataFrame(r, SCHEMA)
    I.merge_into_partitions(spark, path, rows(("a", day(1), 1), ("b", day(2), 1), ("c", day(3), 1), ("d", None, 1)), "id", "day")
    gone = spark.createDataFrame([("c",), ("d",)], "id string")
    I.merge_into_partitions(spark, path, rows(("a", day(2), 2)), "id", "day", deletes=gone)
    got = spark.read.schema(SCHEMA).parquet(path).select("id", "day", "v").collect()
    assert sorted(map(tuple, got)) == [("a", day(2), 2), ("b", day(2), 1)]


@pytest.fixture
def small_folder(spark, data_dir, tmp_path):
    """An input folder with the catalogs and made-up lake files of two hours; a late one corrects the first."""
    event = lambda i, wait, at: {"event_type": "QUEUE_ENTRY", "event_id": f"e{i}", "guest_id": f"g{i}", "park": park,
                                 "ride": ride, "wait_time_mins": wait, "timestamp": at}
    inputs = Inputs(spark, f"{data_dir}/sf0.001")
    ride, park = inputs.park_sites.filter("site_kind = 'ride' AND park IS NOT NULL").select("site_name", "park").first()
    files = [(key("arrivals", "QUEUE_ENTRY", f"e{i}", "2026-07-04T10:00:00Z"), event(i, 5 * i, "2026-07-04T10:00:00Z"),
              "2026-07-04T10:01:00Z") for i in range(1, 6)]
    files += [(key("arrivals", "QUEUE_ENTRY", "e1", "2026-07-05T10:00:00Z"), event(1, 50, "2026-07-05T10:00:00Z"),
               "2026-07-05T10:01:00Z")]
    lake(spark, files).write.parquet(f"{tmp_path}/in/lake_objects.parquet")
    for table in ("park_sites", "ticket_catalog"):
        inputs.table(table).write.parquet(f"{tmp_path}/in/{table}.parquet")
    return f"{tmp_path}/in"


def contents(spark, root):
    wh = W.Warehouse(spark, root)
    names = ["raw_queue_entry", "stg_queue_entry", "fact_queue_entry", "event_header"]
    return {n: sorted(str(r) for r in wh.table(n).drop("raw_id", "raw_payload").collect()) for n in names}


def test_run_stopped_after_any_step_can_be_repeated(spark, small_folder, tmp_path, monkeypatch):
    empty, first, second = (dt.datetime(2026, 7, d, 11, 5) for d in (3, 4, 5))
    for run in (empty, first, second):
        W.run_hour(spark, small_folder, str(tmp_path / "whole"), run, land_messages=False, catalog="whole_")
    want = contents(spark, str(tmp_path / "whole"))
    listed = {"raw_queue_entry": "raw", "stg_queue_entry": "core", "fact_queue_entry": "gold", "event_header": "gold"}
    for name, layer in listed.items():
        rows = spark.table(f"whole_{layer}.{name}")
        assert rows.count() == len(want[name]) and not any("_next" in f for f in rows.inputFiles())
    for layer in catalog.SCHEMAS:
        spark.sql(f"DROP DATABASE whole_{layer} CASCADE")
    assert [len(v) for v in want.values()] == [6, 5, 5, 5]

    def stop(*args, **kwargs):
        raise RuntimeError("planted failure")

    root = str(tmp_path / "stopped")
    for run, steps in ((first, [(I, "record_loaded"), (W, "merge_silver")]), (second, [(W, "seed_dimensions"), (W, "run_tests")])):
        for module, step in steps:
            with monkeypatch.context() as patch:
                patch.setattr(module, step, stop)
                with pytest.raises(RuntimeError, match="planted"):
                    W.run_hour(spark, small_folder, root, run, land_messages=False)
        W.run_hour(spark, small_folder, root, run, land_messages=False)
    assert contents(spark, root) == want
    # The corrected event sits twice in the append-only table, which a strict run refuses.
    with pytest.raises(W.FailedTests, match="unique_raw_queue_entry_event_id"):
        W.run_hour(spark, small_folder, root, second, land_messages=False, stop_on_failures=True)


def test_text_after_a_document_is_refused(spark):
    good = ['{"a":1}', ' [1, 2] ', "null", '"x"', '{"a":"] }"}']
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', "1, 2", "1] [2", "1]", "", "{", "[1", '{"a":1},']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    from parkflow.functions.json_fields import parse_document

    got = {r.t: r.ok for r in rows.select("t", parse_document(F.col("t")).isNotNull().alias("ok")).collect()}
    assert got == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False)}


def test_values_round_once_and_names_may_match_two_tables(spark):
    # Made-up basket and queue documents with awkward numbers.
    sale = '{"event_id":"s","order_id":"o","guest_id":"g","park":"p","venue":"v","store":"v","items":[],' \
           '"total_price":1.0049999999999999,"payment_method":"cash","timestamp":"2026-07-04T10:00:00Z"}'
    queue = '{"event_id":"q","guest_id":"g","park":"p","ride":"r","wait_time_mins":34.49999999999999,"timestamp":"2026-07-04T10:00:00Z"}'
    objects = lake(spark, [(key("transactions", "GIFT_STORE_SALE_FOOD_SALE", "s"), sale, "2026-07-04T10:01:00Z"),
                           (key("arrivals", "QUEUE_ENTRY", "q"), queue, "2026-07-04T10:01:00Z"),
                           (key("arrivals", "QUEUE_ENTRY", "x"), queue + " more", "2026-07-04T10:01:00Z")])
    rows = B.all_bronze_rows(objects).selectExpr("target_table", "total_price", "wait_time_mins", "_reason").collect()
    assert {(r.target_table, str(r.total_price), r.wait_time_mins, r._reason) for r in rows} == {
        ("raw_food_sale", "1.00", None, None), ("raw_gift_store_sale", "1.00", None, None),
        ("raw_queue_entry", "None", 34, None), ("raw_queue_entry", "None", None, "unparseable")}
    assert len(rows) == 4


def test_full_refresh_fills_a_bootstrapped_table_by_name(spark, tmp_path):
    report = catalog.bootstrap(spark, str(tmp_path / "catalog")).collect()
    assert {r.status for r in report} == {"ok"}
    names = spark.table("gold.dim_park").columns
    one = spark.createDataFrame([(7, "p")], "park_id int, park_name string")
    catalog.full_refresh(spark, one, "gold.dim_park", ["park_name", "park_id"])
    got = spark.table("gold.dim_park").collect()
    assert len(got) == 1 and (got[0].park_id, got[0].park_name) == (7, "p") and len(names) > 2
