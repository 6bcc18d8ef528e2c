"""The guest master load over whole folders against Python's csv module."""

import csv

import pyarrow.parquet as pq
import pytest

from parkflow.jobs import guests

FIELDS = ["guest_id", "first_name", "last_name", "email", "origin_state", "loyalty_tier"]


def plain_load(lines):
    out = {}
    for r in lines:
        text = r["line_text"]
        if r["line_no"] == 1 or text.strip(" ") == "" or text.count('"') % 2:
            continue
        values = next(csv.reader([text], quotechar='"', doublequote=True))
        values = (values + [None] * 6)[:6]
        row = {f: (v if v != "" else None) for f, v in zip(FIELDS, values)}
        if row["guest_id"] is not None and len(row["guest_id"]) > 20:
            continue
        out[(r["file_name"], r["line_no"])] = tuple(row[f] for f in FIELDS)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_guest_master_load_matches_csv_module(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = pq.read_table(f"{root}/guest_csv_lines.parquet").to_pylist()
    got = {(r.file_name, r.line_no): tuple(r[f] for f in FIELDS) for r in guests.guest_master_load(spark, root).collect()}
    assert got == plain_load(lines)
