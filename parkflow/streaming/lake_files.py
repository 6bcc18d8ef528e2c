"""Exactly-once bronze loads of lake files with Spark's file stream source.

The file source records every file it has handed to a batch in its
checkpoint, so each run (``availableNow``) picks up only files that arrived
since, in any hour folder, including late files of past hours.  Each batch is
checked once for all seven bronze tables and appended; the batch's object
keys are also anti-joined against the loaded-files log, so a batch retried
after a failure does not append twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.plans import bronze as B
from parkflow.plans import incremental as I
from parkflow.plans.specs import BRONZE_SPECS
from parkflow.sources.lake import _regex_escape


def lake_file_stream(spark: SparkSession, lake_root: str) -> DataFrame:
    """New lake files as objects (key relative to ``lake_root``), read whole."""
    base = lake_root.rstrip("/")
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(base)
    )
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _regex_escape(base.split("://")[-1]) + "/", "")
    return files.select(
        rel.alias("object_key"),
        F.col("content").alias("body"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )


def load_batch(batch: DataFrame, warehouse: str, loaded_at: dt.datetime | None = None) -> None:
    spark = batch.sparkSession
    log_path = f"{warehouse}/raw/_loaded_files"
    fresh = I.new_files(batch, I.loaded_log(spark, log_path))
    stamp = F.lit(loaded_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    since = I.first_modified(fresh)
    checked = B.all_bronze_rows(fresh).withColumn("loaded_at", stamp).persist()
    for spec in BRONZE_SPECS:
        B.append_bronze(B.split_bronze(checked, spec), f"{warehouse}/raw/{spec.table}", since)
    rejects = checked.filter("_reason IS NOT NULL").selectExpr(
        "object_key", "target_table", "_reason AS reason", "_field AS field"
    )
    B.append_rejects(rejects, f"{warehouse}/raw/_rejects")
    I.record_loaded(spark, log_path, checked)
    checked.unpersist()


def load_new_lake_files(spark: SparkSession, lake_root: str, warehouse: str, checkpoint: str,
                        loaded_at: dt.datetime | None = None):
    """Run the load until every file present now is loaded; returns the finished query."""
    query = (
        lake_file_stream(spark, lake_root)
        .writeStream.foreachBatch(lambda df, _id: load_batch(df, warehouse, loaded_at))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
