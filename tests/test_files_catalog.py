"""Guest CSV files on disk, CSV export round trip, and catalog bootstrap.

The guest rows are made up for the test.
"""

import gzip
import os
import tempfile

from helpers import ts

from parkflow.plans import catalog as C
from parkflow.plans import guests as Gu
from parkflow.sources import files as Fi


def test_guest_csv_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="guests-")
    text = ('GUEST_ID,FIRST_NAME,LAST_NAME,EMAIL,ORIGIN_STATE,LOYALTY_TIER\r\n'
            'g_00000001,Ann,"Lee, Jr.",ann@example.com,PA,silver\r\n'
            '\r\n'
            'g_00000002,Bo,Ng,,ca,GOLD\r\n')
    with gzip.open(os.path.join(folder, "guests_0000_00.csv.gz"), "wt", encoding="utf-8", newline="") as f:
        f.write(text)
    lines = Fi.read_csv_lines(spark, folder)
    got = sorted((r.line_no, r.line_text) for r in lines.collect())
    assert got == [(1, "GUEST_ID,FIRST_NAME,LAST_NAME,EMAIL,ORIGIN_STATE,LOYALTY_TIER"),
                   (2, 'g_00000001,Ann,"Lee, Jr.",ann@example.com,PA,silver'), (3, ""),
                   (4, "g_00000002,Bo,Ng,,ca,GOLD")]
    guests = Gu.guest_master_load(lines)
    assert {r.guest_id for r in guests.collect()} == {"g_00000001", "g_00000002"}
    out = os.path.join(folder, "table")
    Fi.write_guests(guests, out)
    assert spark.read.parquet(out).filter("created_at IS NOT NULL").count() == 2


def test_export_csv_reads_back(spark):
    df = spark.createDataFrame([("p2", None, ts("2026-07-04T15:00:00Z")), ("p1", 'a "b", c', ts("2026-07-04T16:00:00Z"))],
                               "performance_id string, show_name string, scheduled_start timestamp")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    Fi.export_csv(df, folder, ["performance_id"])
    parts = sorted(p for p in os.listdir(folder) if p.endswith(".csv"))
    text = "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts)
    assert text.startswith("PERFORMANCE_ID,SHOW_NAME,SCHEDULED_START")
    assert '"a ""b"", c"' in text and "2026-07-04T15:00:00Z" in text


def test_bootstrap_creates_all_tables_once(spark):
    wh = tempfile.mkdtemp(prefix="catalog-")
    first = C.bootstrap(spark, wh).collect()
    assert len(first) == 7 + 10 + 10 and all(r.status == "ok" for r in first)
    again = C.bootstrap(spark, wh).collect()  # running it twice creates nothing new
    assert all(r.status == "ok" for r in again)
    names = [r.table_name for r in C.list_tables(spark, "raw").collect()]
    assert names == sorted(names) and "raw_park_entry" in names


def test_full_refresh_keeps_declared_columns(spark):
    from parkflow.plans import gold as G

    wh = tempfile.mkdtemp(prefix="refresh-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS refresh_gold LOCATION '{wh}/refresh_gold'")
    cols = ", ".join(f"{c} string" for c in G.TICKET_SALE_COLUMNS)
    rows = spark.createDataFrame([tuple(f"{c}-{i}" for c in G.TICKET_SALE_COLUMNS) for i in range(3)], cols)
    for _ in range(2):  # a second refresh replaces the table with the same rows
        C.full_refresh(spark, rows, "refresh_gold.fact_ticket_sale", G.TICKET_SALE_DECLARED)
    table = spark.table("refresh_gold.fact_ticket_sale")
    assert table.columns == G.TICKET_SALE_DECLARED and table.count() == 3
