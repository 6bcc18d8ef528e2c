import datetime as dt
import json

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)


def lake(spark, objects):
    """A lake DataFrame from (key, body, last_modified) triples; dict bodies become indented JSON."""
    rows = []
    for key, body, modified in objects:
        if isinstance(body, (dict, list)):
            body = json.dumps(body, indent=2, ensure_ascii=False)
        if isinstance(body, str):
            body = body.encode("utf-8")
        rows.append((key, bytearray(body) if body is not None else None, len(body or b""), ts(modified)))
    return spark.createDataFrame(rows, "object_key string, body binary, size_bytes bigint, last_modified timestamp")


def key(prefix, etype, eid, when="2026-07-04T15:00:00Z"):
    t = ts(when)
    return f"{prefix}/year={t.year:04d}/month={t.month:02d}/day={t.day:02d}/hour={t.hour:02d}/{etype}_{eid}.json"
