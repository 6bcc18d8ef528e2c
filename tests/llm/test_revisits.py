import datetime as dt
import random

from parkflow.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, kind string, url string, fetched_at timestamp, headers map<string,string>, digest string, status string"
BODY = {"content-length", "content-type"}


def at(minutes):
    return dt.datetime(2025, 3, 1) + dt.timedelta(minutes=minutes)


def plain(revisit, records):
    earlier = [r for r in records if r[1] == "response" and None not in (r[2], r[3], revisit[2], revisit[3])
               and r[2] == revisit[2] and r[3] < revisit[3]]
    if not earlier:
        return "missing", None, revisit[5]
    best = max(earlier, key=lambda r: (r[3], r[0]))
    mine, other = ({k.lower(): v.removeprefix("W/") for k, v in (r[4] or {}).items()} for r in (revisit, best))
    for name in ("etag", "last-modified"):
        if name in mine and name in other:
            agree = mine[name] == other[name]
            return ("resolved" if agree else "changed"), best[0], best[5] if agree else revisit[5]
    return "unconfirmed", best[0], revisit[5]


def test_equals_searching_all_records(spark):
    rng = random.Random(10)
    records = []
    for i in range(900):
        headers = {k: v for k, v in (("ETag", rng.choice(['"a"', 'W/"a"', '"b"'])), ("Last-Modified", rng.choice("xy")),
                                     ("Content-Length", str(i)), ("Date", str(i))) if rng.random() < 0.7}
        url = rng.choice(["busy.org/a", "busy.org/a", "busy.org/a", f"u{rng.randint(0, 40)}.org/b", None])
        when = at(rng.randint(0, 6000)) if rng.random() < 0.97 else None
        records.append((i, rng.choice(["response", "revisit", "revisit", None]), url, when, headers or None, f"d{i}", "old"))
    frame = spark.createDataFrame(records, SCHEMA).repartition(7)
    by_id = {r[0]: r for r in records}
    got = resolve_revisits(frame, span_seconds=7200).collect()
    assert len(got) == sum(r[1] == "revisit" for r in records)
    for r in got:
        assert (r.status, r.refers_to, r.digest) == plain(by_id[r.record_id], records)
        if r.status == "resolved":
            stored, fresh = ({k.lower(): v for k, v in (by_id[i][4] or {}).items()} for i in (r.refers_to, r.record_id))
            assert r.headers == stored | {k: v for k, v in fresh.items() if k not in BODY}
    assert resolve_revisits(frame.limit(0)).count() == 0


def test_canonical_urls(spark):
    same = ["http://www.Example.org/a/", "https://example.org:443/a#top", " example.org/a"]
    other = ["http://example.org/A", "http://example.org/a?x=1", "http://m.example.org/a"]
    rows = spark.createDataFrame([(u,) for u in same + other + [None]], "url string")
    got = [r[0] for r in rows.select(canonical_url(rows.url)).collect()]
    assert set(got[:3]) == {"example.org/a"} and len(set(got)) == 5
