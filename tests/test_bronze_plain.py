"""Bronze loads over whole input folders against the plain-Python field rules."""

import pyarrow.parquet as pq
import pytest
from plain_rules import check, routed

from parkflow.plans import bronze as B
from parkflow.plans.specs import BRONZE_SPECS
from parkflow.sources.inputs import Inputs


def _fields(spec):
    return [(f.column, f.json_key, f.kind, f.limit, f.required) for f in spec.fields]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bronze_matches_plain_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lake = pq.read_table(f"{root}/lake_objects.parquet").to_pylist()
    objects = Inputs(spark, root).lake_objects
    rejects = {(r.object_key, r.target_table): (r.reason, r.field) for r in B.load_rejects(objects).collect()}
    for spec in BRONZE_SPECS:
        got = {r.s3_file_name: r for r in B.bronze_table(objects, spec).collect()}
        expected_loaded = set()
        for o in lake:
            key = o["object_key"]
            if not routed(key, spec.prefix, spec.event_type):
                continue
            reason, values = check(_fields(spec), o["body"])
            if reason:
                assert rejects.get((key, spec.table)) == reason, key
                continue
            expected_loaded.add(key)
            row = got[key]
            for column, value in values.items():
                if column != "items":
                    assert getattr(row, column) == value, (key, column)
        assert set(got) == expected_loaded
