"""Joining the many one-event files of a lake into few large ones.

A joined lake is a Parquet table with one row per lake object: its key, its
body byte for byte, its size and when it was written.  The table is partitioned
by the objects' folder, so a file never holds objects of two folders.  Loads
read it like the lake it was made from: keys stay, so the record of loaded
files stays valid and nothing loads twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parkflow.plans.incremental import finish_replacement, in_partitions, replace_partitions
from parkflow.session import path_exists

TARGET_BYTES = 128 << 20
STORED = "object_key string, body binary, size_bytes bigint, last_modified timestamp, part bigint, folder string"
# The key up to its last slash; objects outside any folder have none.
FOLDER = "nullif(left(object_key, length(object_key) - length(substring_index(object_key, '/', -1))), '')"


def stored_lake(spark: SparkSession, path: str) -> DataFrame:
    """The objects of a joined lake, with their folder and the part of it that holds them."""
    return spark.read.schema(STORED).parquet(path)


def with_parts(objects: DataFrame, target_bytes: int) -> DataFrame:
    """Deal the objects of each folder to as many parts as it needs; a folder within the target has one."""
    needed = F.greatest(F.ceil(F.sum("size_bytes") / F.lit(target_bytes)), F.lit(1))
    parts = objects.groupBy(F.col("folder").alias("_folder")).agg(needed.alias("_parts"))
    dealt = objects.join(parts, F.col("folder").eqNullSafe(F.col("_folder")))
    return dealt.withColumn("part", F.pmod(F.xxhash64("object_key"), F.col("_parts"))).select("object_key", "body", "size_bytes", "last_modified", "part", "folder")


def one_file_per_part(objects: DataFrame) -> DataFrame:
    """Bring each part of a folder together, so that it is written as one file.

    The explicit number of tasks keeps the writing of many small folders spread
    over the cluster, and leaves few tasks with two parts of one large folder.
    """
    spark = objects.sparkSession
    split = objects.filter("part > 0").select("folder", "part").distinct().count()
    tasks = max(2 * split, int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return objects.repartition(tasks, "folder", "part")


def compact_lake(objects: DataFrame, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Join lake ``objects`` into files of about ``target_bytes`` at ``path`` and return all objects as stored there.

    Objects that are stored already are left alone, and later ones join their
    folder's file, so running it again changes nothing.  The small files are
    never touched: remove them once this has returned.  A run that was stopped
    is finished by the next one.
    """
    spark = objects.sparkSession
    given = objects.select("object_key", "body", "size_bytes", "last_modified", F.expr(FOLDER).alias("folder"))
    if not path_exists(spark, f"{path}/_SUCCESS"):
        one_file_per_part(with_parts(given, target_bytes)).write.mode("overwrite").partitionBy("folder").parquet(path)
        return stored_lake(spark, path)
    finish_replacement(spark, path, StructType.fromDDL(STORED), "folder", one_file_per_part)
    stored = stored_lake(spark, path)
    fresh = given.join(stored.select("object_key"), "object_key", "left_anti").select(*given.columns)
    touched = [r.folder for r in fresh.select("folder").distinct().collect()]
    if touched:
        joined = stored.filter(in_partitions("folder", touched)).select(*given.columns).unionByName(fresh)
        replace_partitions(spark, path, with_parts(joined, target_bytes), "folder", touched, one_file_per_part)
    return stored_lake(spark, path)


def stored_objects(joined: DataFrame) -> DataFrame:
    """Each object as read back from its joined file, with a digest of its body."""
    return joined.select("object_key", "size_bytes", "last_modified", F.sha2("body", 256).alias("body_sha256"),
                         F.col("_metadata.file_path").alias("stored_file"))
