"""Laws that must hold over the small input folder, and planted faults the checks must catch."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parkflow.jobs import analytics, incremental, layers, quality, reports
from parkflow.plans import gold as G
from parkflow.plans import quality as Q
from parkflow.plans.model import ParkModel


def test_facts_plus_unmatched_equal_silver(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    m = ParkModel(spark, root, shared_scan=True)
    un = layers.unmatched_dimension_rows(spark, root).groupBy("fact_table").count().collect()
    dropped = {r.fact_table: r["count"] for r in un}
    for fact, source in ParkModel.FACT_SOURCES.items():
        assert m.fact(fact).count() + dropped.get(fact, 0) == m.silver(source).count()


def test_suite_has_seventy_tests_and_keys_are_unique(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    suite = {r.test: r for r in quality.data_test_suite(spark, root).collect()}
    assert len(suite) == 70
    for name, r in suite.items():
        assert r.should_warn == r.should_error == (r.failures != 0)
        if name.startswith("unique_stg_") or name.startswith("unique_fact_"):
            assert r.failures == 0, name
    assert suite["not_null_fact_food_sale_line_item_id"].failures == 0


def test_incremental_equals_full_for_any_cutoff(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    full = layers.silver_queue_entry(spark, root)
    cols = full.columns
    want = sorted(tuple(r) for r in full.collect())
    for day in (1, 120, 240, 400):
        cutoff = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        got = incremental.merge_upsert_replay(spark, root, cutoff).select(*cols)
        assert sorted(tuple(r) for r in got.collect()) == want


def test_planted_faults_are_caught(spark):
    catalog = spark.createDataFrame([("single_day", "standard", Decimal("119.00"), Decimal("15.00"), 1)],
                                    "ticket_type string, price_tier string, base_price decimal(10,2), "
                                    "price_variance decimal(10,2), list_pos bigint")
    sales = spark.createDataFrame(
        [("ok", "single_day", Decimal("110.00"), 2, Decimal("220.00")),
         ("low", "single_day", Decimal("95.19"), 1, Decimal("95.19")),  # below 0.8 * base = 95.20
         ("edge", "single_day", Decimal("134.00"), 1, Decimal("134.00")),  # upper bound is inclusive
         ("tot", "single_day", Decimal("110.00"), 2, Decimal("221.00")),
         ("unk", "mystery", Decimal("1.00"), 1, Decimal("5.00"))],
        "event_id string, ticket_type string, unit_price decimal(10,2), quantity int, total_price decimal(10,2)",
    )
    got = {(r.event_id, r.violation) for r in Q.check_ticket_prices(sales, catalog).collect()}
    assert got == {("low", "unit_price_out_of_band"), ("tot", "total_mismatch"), ("unk", "unknown_ticket_type")}


def test_reports_run_and_keep_money_exact(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rev = reports.item_revenue(spark, root)
    assert dict(rev.dtypes)["revenue"] == "decimal(20,2)"
    facts = ParkModel(spark, root)
    food_total = facts.fact("fact_food_sale").agg(F.sum("subtotal")).first()[0]
    rev_food = rev.filter("sale_kind = 'food'").agg(F.sum("revenue")).first()[0]
    assert food_total == rev_food
    top = reports.top_items_per_park(spark, root).collect()
    assert all(1 <= r.item_rank <= 3 for r in top)
    pct = analytics.approx_wait_percentiles(spark, root).collect()
    queues = facts.stg_queue_entry
    for r in pct:
        waits = sorted(x.wait_time_mins for x in queues.filter(F.col("ride") == r.ride).select("wait_time_mins").collect())
        n = len(waits)
        assert n == r.queue_entries
        for p, v in ((0.5, r.p50_wait), (0.9, r.p90_wait)):
            import math

            target = math.ceil(p * n)
            ranks = [i + 1 for i, w in enumerate(waits) if w == v]
            assert ranks and min(abs(k - target) for k in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1e-9
    assert G.TICKET_SALE_DECLARED[-1] == "event_timestamp"
