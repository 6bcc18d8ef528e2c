"""Physical plans: dimension joins broadcast, key filters reach the scan, no Python evaluation."""

from parkflow.jobs import reports
from parkflow.plans.bronze import load_report
from parkflow.sources.inputs import Inputs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_item_revenue_plan(spark, data_dir):
    plan = _plan(reports.item_revenue(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "WindowGroupLimit" in plan  # latest-per-line keeps one row per task before the shuffle
    assert "EvalPython" not in plan
    assert "StartsWith(object_key" in plan  # routing predicate pushed into the lake scan
    # the lake scan reads only the columns it needs
    assert "size_bytes" not in plan.split("FileScan parquet [")[1].split("]")[0]


def test_load_report_parses_lake_once(spark, data_dir):
    plan = _plan(load_report(Inputs(spark, f"{data_dir}/sf0.001").lake_objects))
    assert plan.count("FileScan parquet [object_key") == 1
    assert plan.count("parseJson") <= 1
