"""The stored guest table and the setup of a new warehouse.  All guests and events are made up for the test."""

import datetime as dt

import pytest

from parkflow.jobs import guests as jobs
from parkflow.plans import warehouse as W
from parkflow.plans.catalog import bootstrap

HEAD = "GUEST_ID,FIRST_NAME,LAST_NAME,EMAIL,ORIGIN_STATE,LOYALTY_TIER"


def guest_file(spark, name, *rows):
    return spark.createDataFrame([(name, i + 1, text) for i, text in enumerate((HEAD, *rows))], "file_name string, line_no long, line_text string")


def seen(spark, *rows):
    days = [(g, dt.datetime(2026, 7, first), dt.datetime(2026, 7, last)) for g, first, last in rows]
    return spark.createDataFrame(days, "guest_id string, first_ts timestamp, last_ts timestamp")


def test_guest_refreshes_in_any_number_of_runs(spark, tmp_path):
    old = guest_file(spark, "a", "g1,Ann,Lee,ann@example.com,PA,silver", "g2,Bo,Ng,,ca,gold")
    new = guest_file(spark, "b", "g1,Ann,Lee,,PA,gold", "g3,Cy,Oh,,,")
    events = seen(spark, ("g1", 3, 3), ("g1", 5, 5), ("unknown", 1, 1))
    corrected = seen(spark, ("g1", 4, 4), ("g2", 6, 6))
    wh = W.Warehouse(spark, str(tmp_path / "daily"))
    first = {r.guest_id: r for r in W.refresh_guests(spark, wh, old, events).collect()}
    assert (first["g1"].first_seen_at.day, first["g1"].last_seen_at.day, first["g2"].last_seen_at) == (3, 5, None)
    daily = W.refresh_guests(spark, wh, new, corrected).collect()
    assert {r.guest_id: r.created_at for r in daily if r.guest_id != "g3"} == {g: r.created_at for g, r in first.items()}
    at_once = W.refresh_guests(spark, W.Warehouse(spark, str(tmp_path / "once")), old.unionByName(new), corrected).collect()
    rows = lambda table: sorted(tuple(r)[:-1] for r in table)
    assert rows(daily) == rows(at_once)
    day = lambda n: dt.datetime(2026, 7, n)
    assert rows(daily) == [("g1", "Ann", "Lee", None, "PA", "gold", day(4), day(4)),
                           ("g2", "Bo", "Ng", None, "ca", "gold", day(6), day(6)), ("g3", "Cy", "Oh", None, None, None, None, None)]
    with pytest.raises(RuntimeError, match="empty"):
        W.refresh_guests(spark, W.Warehouse(spark, str(tmp_path / "none")), guest_file(spark, "c"), events)


def test_interrupted_replacement_is_finished(spark, tmp_path):
    events = seen(spark, ("g1", 3, 3))
    wh = W.Warehouse(spark, str(tmp_path))
    before = W.refresh_guests(spark, wh, guest_file(spark, "a", "g1,Ann,Lee,,PA,silver"), events).collect()
    (tmp_path / "core" / "guests").rename(tmp_path / "lost")
    assert W.refresh_guests(spark, wh, guest_file(spark, "a"), events).collect() == before


def test_setup_twice_gives_the_same_tables(spark, data_dir, tmp_path):
    folder, root = f"{data_dir}/sf0.001", str(tmp_path / "wh")
    first = {(r.schema_name, r.table_name): r.row_count for r in W.set_up(spark, folder, root, "twice_").collect()}
    assert len(first) == 27 and None not in first.values()
    filled = {t for (_, t), n in first.items() if n}
    assert filled == {"dim_park", "dim_ride", "dim_ticket_type", "dim_date", "guests", "performances", "performance_cast", "performance_characters"}
    assert first["core", "guests"] == jobs.guest_master_latest(spark, folder).count()
    assert spark.table("twice_gold.dim_park").filter("created_at IS NULL").count() == 0
    again = {(r.schema_name, r.table_name): r.row_count for r in W.set_up(spark, folder, root, "twice_").collect()}
    assert again == first
    # An hourly run writes to the same tables; the catalog shows its new partitions after the next bootstrap.
    W.run_hour(spark, folder, root, dt.datetime(2026, 7, 1, 0, 5), land_messages=False)
    bootstrap(spark, root, "twice_")
    for name in ("raw.raw_queue_entry", "core.stg_queue_entry", "gold.fact_queue_entry", "gold.event_header"):
        spark.catalog.refreshTable(f"twice_{name}")
        assert spark.table(f"twice_{name}").count() == W.Warehouse(spark, root).table(name.split(".")[1]).count() > 0
