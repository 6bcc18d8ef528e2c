"""Guest CSV parsing, topic decoding and audits, schedule export.

Guests, messages and shows here are made up for the tests.
"""

from helpers import ts

from parkflow.plans import guests as Gu
from parkflow.plans import schedule as Sch

HEADER = "GUEST_ID,FIRST_NAME,LAST_NAME,EMAIL,ORIGIN_STATE,LOYALTY_TIER"


def test_guest_csv_lines(spark):
    lines = [
        ("f1.csv.gz", 1, HEADER),
        ("f1.csv.gz", 2, 'g_00000001,Ann,"Lee, Jr.",ann@example.com,PA,silver'),
        ("f1.csv.gz", 3, "g_00000002,Bo,Ng,,ca,GOLD"),
        ("f1.csv.gz", 4, "g_00000003,Cy,Oh,cy@example.com,NY"),  # short row
        ("f1.csv.gz", 5, "g_00000004,Di,Po,di@example.com,WA,vip,extra"),  # long row
        ("f1.csv.gz", 6, 'g_00000005,"Ed,Fox'),  # unbalanced quote
        ("f1.csv.gz", 7, ""),
        ("f1.csv.gz", 8, "g_" + "9" * 30 + ",Zu,Zo,z@example.com,TX,basic"),  # id too long
        ("f1.csv.gz", 9, '  g_00000006,  Pad ,"Say ""hi""",e@example.com,OH,basic'),
        ("f2.csv.gz", 1, HEADER),
        ("f2.csv.gz", 2, "g_00000002,Bo,Ng,bo@example.com,CA,platinum"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line_text string")
    rows = {(r.file_name, r.line_no): r for r in Gu.guest_master_load(df).collect()}
    assert set(rows) == {("f1.csv.gz", n) for n in (2, 3, 4, 5, 9)} | {("f2.csv.gz", 2)}
    assert rows[("f1.csv.gz", 2)].last_name == "Lee, Jr."
    assert rows[("f1.csv.gz", 3)].email is None and rows[("f1.csv.gz", 3)].origin_state == "ca"
    assert rows[("f1.csv.gz", 4)].loyalty_tier is None
    assert rows[("f1.csv.gz", 5)].loyalty_tier == "vip"
    r9 = rows[("f1.csv.gz", 9)]
    assert r9.guest_id == "  g_00000006" and r9.first_name == "  Pad " and r9.last_name == 'Say "hi"'
    latest = {r.guest_id: r for r in Gu.guest_master_latest(Gu.guest_master_load(df)).collect()}
    assert latest["g_00000002"].loyalty_tier == "platinum" and latest["g_00000002"].file_name == "f2.csv.gz"
    preview = Gu.guest_preview(Gu.guest_master_load(df), 3).collect()
    assert [r.position for r in preview] == [1, 2, 3] and all(r.total_guests == 6 for r in preview)
    assert preview[0].guest_id == "  g_00000006"


def msg(topic, part, off, value, key=b"k", broker="2026-07-04T15:00:05Z"):
    return (topic, part, off, bytearray(key) if key is not None else None,
            bytearray(value) if value is not None else None, ts(broker))


SCHEMA = "topic string, kafka_partition int, msg_offset bigint, msg_key binary, msg_value binary, broker_ts timestamp"


def test_csv_export_quotes_and_nulls(spark):
    sched = spark.createDataFrame(
        [("perf_2", 'Show "Big", Night', "parade", "p", "v", 30, 100, 4, ts("2026-07-04T15:00:00Z"),
          ts("2026-07-04T15:30:00Z")),
         ("perf_1", "Plain", "show", "p", "v", 30, 100, 9, ts("2026-07-04T16:00:00Z"), ts("2026-07-04T16:30:00Z"))],
        "performance_id string, show_name string, show_type string, park string, venue string, duration_mins int, "
        "capacity int, float_count int, scheduled_start timestamp, scheduled_end timestamp",
    )
    lines = [r.line_text for r in sorted(Sch.csv_lines(Sch.performances(sched), ["performance_id"]).collect(),
                                         key=lambda r: r.line_no)]
    assert lines[0] == ("PERFORMANCE_ID,SHOW_NAME,TYPE,PARK,VENUE,DURATION_MINS,CAPACITY,FLOAT_COUNT,"
                        "SCHEDULED_START,SCHEDULED_END")
    assert lines[1] == "perf_1,Plain,show,p,v,30,100,,2026-07-04T16:00:00Z,2026-07-04T16:30:00Z"
    assert lines[2] == 'perf_2,"Show ""Big"", Night",parade,p,v,30,100,4,2026-07-04T15:00:00Z,2026-07-04T15:30:00Z'
