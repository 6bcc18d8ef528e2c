"""Real lake files can be read one hour folder at a time."""

import datetime as dt

from parkflow.sources.lake import hour_folder, read_lake_files

DAY = dt.date(2026, 7, 4)


def test_one_hour_lists_only_its_folder(spark, tmp_path):
    for hour, name in ((10, "a"), (10, "b"), (11, "c")):
        folder = tmp_path / hour_folder("arrivals", DAY, hour)
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"PARK_ENTRY_{name}.json").write_text("{}")
    one = hour_folder("arrivals", DAY, 10)
    everything, hour = read_lake_files(spark, str(tmp_path)), read_lake_files(spark, str(tmp_path), folder=one)
    assert everything.count() == 3 and len(hour.inputFiles()) == 2
    assert sorted(hour.collect()) == sorted(r for r in everything.collect() if r.object_key.startswith(one))
    missing = read_lake_files(spark, str(tmp_path), folder=one.replace("hour=10", "hour=12"))
    assert missing.count() == 0 and missing.columns == everything.columns
