"""The data tests of a warehouse, kept up to date from the partitions that changed.

Every run stores what it counted per table partition: nulls per tested column,
rows per value of columns with an accepted list, and the keys that occur more
than once.  The next run opens only partitions whose files differ from those it
has counts for, and adds up the stored counts of all others.

Keys may repeat across partitions, so they need more than counts.  A key can
only have become a repeated one if a changed partition holds it, and can only
have stopped being one if it was on the list.  Just these keys are counted
again, in the partitions that the table's key index names for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.plans.incremental import in_partitions, index_keys
from parkflow.plans.quality import ACCEPTED_RULES, NOT_NULL_EXTRA, TABLE_KEYS, TableSource
from parkflow.session import path_exists, run_together

STATE_COLUMNS = "run bigint, table_name string, part string, signature bigint, test string, value string, n bigint"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a partition value


def partition_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per table partition with a signature of its files: their names, sizes and write times."""
    if not paths:
        return spark.createDataFrame([], "table_name string, part string, signature bigint")
    name = lambda group: F.regexp_extract("path", "([^/]+)/[^/=]+=([^/]+)/[^/]+$", group)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.groupBy(name(1).alias("table_name"), name(2).alias("part")).agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("signature"))


def latest_states(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """The states of the last complete run and its number; no rows and 0 before the first.

    Runs write to two folders in turn, so a run that stops leaves the states of the one before.
    """
    found = (spark.createDataFrame([], STATE_COLUMNS), 0)
    for slot in (0, 1):
        if path_exists(spark, f"{folder}/{slot}/_SUCCESS"):
            states = spark.read.schema(STATE_COLUMNS).parquet(f"{folder}/{slot}")
            run = states.agg(F.max("run")).first()[0] or 0
            found = max(found, (states, run), key=lambda s: s[1])
    return found


def count_partitions(rows: DataFrame, table: str, partition: str) -> DataFrame:
    """Nulls per tested column and rows per value of columns with an accepted list, for each partition."""
    part = F.coalesce(F.col(partition).cast("string"), F.lit(NO_VALUE)).alias("part")
    columns = [TABLE_KEYS[table], *NOT_NULL_EXTRA[table]]
    nulls = rows.groupBy(part).agg(F.array(*[
        F.struct(F.lit(f"not_null_{table}_{c}").alias("test"), F.lit(None).cast("string").alias("value"), F.count_if(F.col(c).isNull()).alias("n"))
        for c in columns]).alias("counts")).select("part", F.inline("counts"))
    values = [rows.filter(F.col(c).isNotNull()).groupBy(part, F.lit(f"accepted_values_{t}_{c}").alias("test"), F.col(c).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")) for t, c, _ in ACCEPTED_RULES if t == table]
    return reduce(DataFrame.unionByName, values, nulls).select(F.lit(table).alias("table_name"), "part", "test", "value", "n")


def repeated_keys(table: DataFrame, path: str, name: str, partition: str, changed: DataFrame, known: DataFrame) -> DataFrame:
    """The keys that occur more than once now, given the ``changed`` partitions' rows and the keys ``known`` to repeat before."""
    key = TABLE_KEYS[name]
    held = changed.select(key, partition).filter(F.col(key).isNotNull())
    before = known.filter(F.col("test") == f"unique_{name}_{key}").select(F.col("value").alias(key))
    places = index_keys(table.sparkSession, path, held, before, key, partition)
    keys = held.select(key).unionByName(before).distinct()
    counts = table.filter(in_partitions(partition, places)).select(key).join(keys, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter("n > 1").select(F.lit(name).alias("table_name"), F.lit(f"unique_{name}_{key}").alias("test"),
                                         F.col(key).alias("value"), "n")


def update_states(spark: SparkSession, folder: str, read: TableSource, places: dict[str, tuple[str, str]]) -> DataFrame:
    """Count what changed since the last run, store the states of all partitions and return them.

    ``places`` gives the path and partition column of every stored table, and ``read`` its rows.
    """
    old, run = latest_states(spark, folder)
    identity = ["table_name", "part", "signature"]
    files = partition_files(spark, [path for path, _ in places.values()]).persist()
    changed: dict[str, list[str]] = {}
    for row in files.join(old, identity, "left_anti").collect():
        changed.setdefault(row.table_name, []).append(row.part)

    def count(name: str) -> tuple[DataFrame, DataFrame]:
        (path, partition), table = places[name], read(name)
        rows = table.filter(F.coalesce(F.col(partition).cast("string"), F.lit(NO_VALUE)).isin(changed[name]))
        return count_partitions(rows, name, partition), repeated_keys(table, path, name, partition, rows, old)

    empty = spark.createDataFrame([], STATE_COLUMNS)
    counted = run_together([lambda name=name: count(name) for name in changed])
    counts = reduce(DataFrame.unionByName, [c for c, _ in counted], empty.select("table_name", "part", "test", "value", "n"))
    repeats = reduce(DataFrame.unionByName, [r for _, r in counted], empty.select("table_name", "test", "value", "n"))
    # A partition without rows has no counts, but its signature is kept all the same.
    fresh = files.join(old, identity, "left_anti").join(counts, ["table_name", "part"], "left")
    kept = old.join(files, identity, "left_semi").unionByName(
        old.filter(F.col("part").isNull() & F.col("table_name").isin([t for t in places if t not in changed])))
    states = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [kept.drop("run"), fresh, repeats])
    path = f"{folder}/{(run + 1) % 2}"
    columns = [c.split()[0] for c in STATE_COLUMNS.split(", ")]
    states.withColumn("run", F.lit(run + 1).cast("bigint")).select(*columns).write.mode("overwrite").parquet(path)
    files.unpersist()
    return spark.read.schema(STATE_COLUMNS).parquet(path)


def suite_results(states: DataFrame, park_sites: DataFrame, ticket_catalog: DataFrame) -> DataFrame:
    """The results of all 70 tests, as ``quality.data_test_suite`` gives them, from stored states.

    Accepted lists are applied here, so a value that a catalog adds later is accepted without counting anything again.
    """
    spark = states.sparkSession
    lists = {"park_names": park_sites.filter("site_kind = 'park'").select(F.col("site_name").alias("value")),
             "ticket_types": ticket_catalog.select(F.col("ticket_type").alias("value"))}
    accepted = []
    for table, column, source in ACCEPTED_RULES:
        values = lists[source] if isinstance(source, str) else spark.createDataFrame([(v,) for v in source], "value string")
        accepted.append(values.select(F.lit(f"accepted_values_{table}_{column}").alias("test"), "value"))
    tests = [(f"not_null_{t}_{c}",) for t, key in TABLE_KEYS.items() for c in [key, *NOT_NULL_EXTRA[t]]]
    tests += [(f"unique_{t}_{key}",) for t, key in TABLE_KEYS.items()] + [(f"accepted_values_{t}_{c}",) for t, c, _ in ACCEPTED_RULES]
    bad = states.join(reduce(DataFrame.unionByName, accepted), ["test", "value"], "left_anti")
    # Null tests count rows; the others count different values.
    failures = bad.groupBy("test").agg(F.when(F.col("test").startswith("not_null"), F.sum("n")).otherwise(F.count_distinct("value")).alias("failures"))
    return spark.createDataFrame(tests, "test string").join(failures, "test", "left").select(
        "test", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")
    ).select("*", (F.col("failures") != 0).alias("should_warn"), (F.col("failures") != 0).alias("should_error"))
