"""The flagship report over whole input folders against a plain-Python pipeline."""

import pyarrow.parquet as pq
import pytest
from plain_rules import item_revenue

from parkflow.jobs import reports
from parkflow.plans.specs import FOOD_SALE, GIFT_STORE_SALE


def _fields(spec):
    return [(f.column, f.json_key, f.kind, f.limit, f.required) for f in spec.fields]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_item_revenue_matches_plain_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lake = pq.read_table(f"{root}/lake_objects.parquet").to_pylist()
    sites = pq.read_table(f"{root}/park_sites.parquet").to_pylist()
    want = item_revenue(lake, sites, {
        "food": ("FOOD_SALE", "venue", _fields(FOOD_SALE)),
        "gift": ("GIFT_STORE_SALE", "store", _fields(GIFT_STORE_SALE)),
    })
    got = {(r.sale_kind, r.park_id, r.date_id, r.item_name): (r.units, r.revenue, r.line_count)
           for r in reports.item_revenue(spark, root).collect()}
    assert got == want
