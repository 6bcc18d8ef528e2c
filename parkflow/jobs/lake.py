"""Jobs that look after the event lake itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkflow.plans.compaction import compact_lake, stored_objects
from parkflow.plans.drift import payload_field_drift as field_drift
from parkflow.plans.model import ParkModel
from parkflow.plans.tracing import lake_event_trace as event_trace
from parkflow.session import scratch_dir, use_utc
from parkflow.sources.inputs import Inputs


def lake_event_trace(spark: SparkSession, root: str) -> DataFrame:
    """The furthest layer that each lake file's event reached, with the reason it stopped there."""
    m = ParkModel(spark, root, shared_scan=True)
    return event_trace(m.inputs.lake_objects, m.all_bronze, m.dims)


def payload_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON field in the lake per event type, with its types and first and last appearance."""
    use_utc(spark)
    return field_drift(Inputs(spark, root).lake_objects)


def lake_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Join the small files of each lake hour into large ones; every object as read back from them."""
    use_utc(spark)
    return stored_objects(compact_lake(Inputs(spark, root).lake_objects, scratch_dir(spark, "joined-lake")))
