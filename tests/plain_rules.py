"""A plain-Python reading of the bronze field rules, independent of the Spark code.

Used by the tests as a brute-force check: one JSON document at a time with
the standard library's ``json`` module.
"""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
REASONS = {1: "missing_field", 2: "bad_value", 3: "too_long"}


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return Decimal(str(v))
    if isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except Exception:
            return None
        return d if d.is_finite() else None
    return None


def convert(kind, v, limit=None):
    if kind == "text":
        if isinstance(v, bool):
            return None
        if isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return json.dumps(v)
        return None
    if kind == "int":
        d = number(v)
        if d is None:
            return None
        i = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        return i if -2**31 <= i < 2**31 else None
    if kind == "money":
        d = number(v)
        if d is None:
            return None
        q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return q if abs(q) < Decimal("100000000") else None
    if kind == "timestamp":
        if not isinstance(v, str) or not ISO.match(v):
            return None
        try:
            t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        except ValueError:
            return None
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def routed(key, prefix, event_type):
    name = key.rsplit("/", 1)[-1]
    return key.startswith(prefix + "/") and event_type in name and name.endswith(".json")


def check(fields, body):
    """(reason, field) for a rejected body, or (None, values) for a loaded one.

    ``fields`` lists (column, json key, kind, limit, required).
    """
    text = body.decode("utf-8", errors="replace")
    try:
        doc = json.loads(text)
    except ValueError:
        return ("unparseable", None), None
    if not isinstance(doc, dict):
        return ("unparseable", None), None
    status, values = {}, {}
    for column, key, kind, limit, required in fields:
        if kind == "variant":
            values[column] = doc.get(key)
            continue
        if doc.get(key) is None:
            status[column] = 1 if required else None
            values[column] = None
            continue
        v = convert(kind, doc[key])
        values[column] = v
        if v is None:
            status[column] = 2
        elif kind == "text" and limit and len(v) > limit:
            status[column] = 3
    codes = [c for c in status.values() if c]
    if not codes:
        return None, values
    worst = min(codes)
    field = next(c for c, *_ in fields if status.get(c) == worst)
    return (REASONS[worst], field), None


def next_load(t):
    slot = t.replace(minute=5, second=0, microsecond=0)
    return slot if slot > t else slot + dt.timedelta(hours=1)


def _desc_key(values):
    """Sort key for 'greatest first, null lowest' over a tuple of values."""
    return tuple((0,) if v is None else (1, v) for v in values)


def basket_lines(lake, etype, place, fields):
    """Latest line per line item id of one basket type: a dict of line id to row tuple.

    Row: event_id, order_id, guest_id, park, place, order_total, payment_method,
    event_timestamp, event_date, event_hour, item_name, item_category, quantity,
    unit_price, subtotal.
    """
    lines = {}
    for o in lake:
        if not routed(o["object_key"], "transactions", etype):
            continue
        reason, v = check(fields, o["body"])
        if reason or not isinstance(v.get("items"), list):
            continue
        loaded = next_load(o["last_modified"].replace(tzinfo=None))
        ts = v["event_timestamp"]
        for i, el in enumerate(v["items"]):
            el = el if isinstance(el, dict) else {}
            name = convert("text", el["name"]) if el.get("name") is not None else None
            cat = convert("text", el["category"]) if el.get("category") is not None else None
            q = convert("int", el["quantity"]) if el.get("quantity") is not None else None
            p = convert("money", el["unit_price"]) if el.get("unit_price") is not None else None
            sub = convert("money", el["subtotal"]) if el.get("subtotal") is not None else None
            row = (v["event_id"], v["order_id"], v["guest_id"], v["park"].lower(), v[place].lower(),
                   v["total_price"], v["payment_method"].lower(), ts, ts.date(), ts.hour, name, cat, q, p, sub)
            lid = f"{v['event_id']}_{i}"
            key = _desc_key((loaded, ts) + row[:7] + row[8:])
            if lid not in lines or key > lines[lid][0]:
                lines[lid] = (key, row)
    return {lid: row for lid, (_, row) in lines.items()}


def item_revenue(lake, park_sites, kinds):
    """Units, revenue and lines per (kind, park_id, date_id, item) from raw lake objects.

    ``kinds`` maps a sale kind to (event type, place field, fields of its bronze table).
    """
    parks = {r["site_name"]: i + 1 for i, r in enumerate(
        sorted((r for r in park_sites if r["site_kind"] == "park"), key=lambda r: r["list_pos"]))}
    out = {}
    for kind, (etype, place, fields) in kinds.items():
        for row in basket_lines(lake, etype, place, fields).values():
            park, day = row[3], row[8]
            if park not in parks or day.year != 2026:
                continue
            cell = out.setdefault((kind, parks[park], int(day.strftime("%Y%m%d")), row[10]), [None, None, 0])
            q, s = row[12], row[14]
            cell[0] = q if cell[0] is None else cell[0] + (q or 0)
            cell[1] = s if cell[1] is None else cell[1] + (s or 0)
            cell[2] += 1
    return {k: tuple(v) for k, v in out.items()}


def silver_rows(lake, sources, lower, columns, place_null=None):
    """Latest row per event id over loaded objects of several bronze sources.

    ``sources`` lists (prefix, event type, fields); ``lower`` the columns to
    lower-case; ``columns`` the output columns before the time and lineage
    columns.  Ties go to the later event time, then the greater remaining columns.
    """
    latest = {}
    for prefix, etype, fields in sources:
        for o in lake:
            if not routed(o["object_key"], prefix, etype):
                continue
            reason, v = check(fields, o["body"])
            if reason:
                continue
            row = {c: v.get(c) for c in columns}
            for c in lower:
                if row.get(c) is not None:
                    row[c] = row[c].lower()
            ts = v["event_timestamp"]
            loaded = next_load(o["last_modified"].replace(tzinfo=None))
            out = dict(row, event_timestamp=ts, event_date=ts.date(), event_hour=ts.hour, loaded_at=loaded,
                       s3_file_name=o["object_key"])
            rest = [out[c] for c in columns if c != "event_id"] + [ts.date(), ts.hour, o["object_key"]]
            key = _desc_key([loaded, ts] + rest)
            if v["event_id"] not in latest or key > latest[v["event_id"]][0]:
                latest[v["event_id"]] = (key, out)
    return [r for _, r in latest.values()]


def dimension_ids(park_sites, ticket_catalog):
    parks = {r["site_name"]: i + 1 for i, r in enumerate(
        sorted((r for r in park_sites if r["site_kind"] == "park"), key=lambda r: r["list_pos"]))}
    tickets = {r["ticket_type"]: i + 1 for i, r in enumerate(sorted(ticket_catalog, key=lambda r: r["list_pos"]))}
    return parks, tickets
