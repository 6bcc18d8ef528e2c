"""Whoever reads a table through the catalog sees whole partitions while a merge replaces them."""

import datetime as dt
import glob
import os
import uuid

import pytest

from parkflow.plans import incremental as I

day = lambda n: None if n is None else dt.date(2026, 7, n)


@pytest.fixture
def table(spark, tmp_path):
    name = f"merged_{uuid.uuid4().hex}"
    # A quote in the folder's name must not break the statements that name it.
    path = str(tmp_path / "it's a table")
    spark.sql(f"CREATE TABLE {name} (id string, n int, day date) USING parquet PARTITIONED BY (day) LOCATION \"{path}\"")
    yield name, path
    spark.sql(f"DROP TABLE {name}")


def test_readers_see_whole_partitions_during_a_merge(spark, table, monkeypatch):
    name, path = table
    rows = lambda *r: spark.createDataFrame([(i, n, day(d)) for i, n, d in r], "id string, n int, day date")
    seen = lambda: sorted(((r.id, r.n, r.day and r.day.day) for r in spark.table(name).collect()), key=str)
    merge = lambda new, gone=(): I.merge_into_partitions(
        spark, path, new, "id", "day", deletes=spark.createDataFrame([(g,) for g in gone], "id string"), table=name)
    merge(rows(("a", 1, 1), ("b", 1, 2), ("c", 1, 3), ("d", 1, None), ("e", 1, None)))
    assert seen() == [("a", 1, 1), ("b", 1, 2), ("c", 1, 3), ("d", 1, None), ("e", 1, None)]

    # The old files vanish in the middle of the switch, and then the run stops.
    during, overwrite = [], I.overwrite_partitions

    def stopped(staged, *_):
        for file in glob.glob(f"{glob.escape(path)}/day=*/*.parquet"):
            if "day=2026-07-02" not in file:
                os.remove(file)
        during.append(seen())
        raise RuntimeError("planted failure")

    want = [("a", 2, 4), ("b", 1, 2), ("d", 2, None), ("e", 1, None)]
    monkeypatch.setattr(I, "overwrite_partitions", stopped)
    with pytest.raises(RuntimeError, match="planted"):
        merge(rows(("a", 2, 4), ("d", 2, None)), gone=["c"])
    assert during == [want] and seen() == want

    # The next merge finishes what was stopped, and readers are back at the table's own folder.
    monkeypatch.setattr(I, "overwrite_partitions", overwrite)
    merge(rows(("f", 3, 1)))
    assert seen() == sorted([*want, ("f", 3, 1)], key=str)
    assert not any("_next" in f for f in spark.table(name).inputFiles())
    stored = spark.read.schema("id string, n int, day date").parquet(path).collect()
    assert sorted(((r.id, r.n, r.day and r.day.day) for r in stored), key=str) == seen()
