"""One hourly end-to-end run over a warehouse folder; safe to retry.

The run lands new topic messages in the lake, loads every lake file not
loaded before into the bronze tables, merges the new bronze rows into the
silver tables and the resulting silver rows into the gold facts (both by
touched date partitions), seeds the dimensions once, and runs the 70 data
tests.  Every step is idempotent: a retry of the same run, or of any step
after a failure, adds nothing.

Folder layout under the warehouse root::

    lake/                 landed topic messages (JSON lines in hour folders)
    raw/<table>           bronze tables, raw/_rejects, raw/_loaded_files
    core/<table>          silver tables partitioned by event_date, guests and the show schedule
    gold/<table>          dimensions, event headers, and facts partitioned by date_id
    exports/<table>       the show schedule as CSV files
    tests/                data-test results per run; tests/_states, what they counted per partition
    _checkpoints/         stream checkpoints

``catalog.bootstrap`` lists the same folders as tables of Spark's catalog.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parkflow.plans import bronze as B
from parkflow.plans import dimensions as D
from parkflow.plans import gold as G
from parkflow.plans import guests as Gu
from parkflow.plans import incremental as I
from parkflow.plans import quality as Q
from parkflow.plans import schedule as Sch
from parkflow.plans import silver as S
from parkflow.plans import tracked_tests as T
from parkflow.plans.catalog import bootstrap, table_shapes
from parkflow.plans.model import ParkModel
from parkflow.plans.specs import BRONZE_SPECS
from parkflow.session import path_exists, run_together, use_utc
from parkflow.sources.files import export_csv
from parkflow.sources.inputs import Inputs
from parkflow.streaming import events as Ev

SILVER_MODELS = {
    "stg_park_entry": (("raw_park_entry",), S.park_entry, "event_id"),
    "stg_hotel_checkin": (("raw_hotel_checkin",), S.hotel_checkin, "event_id"),
    "stg_queue_entry": (("raw_queue_entry",), S.queue_entry, "event_id"),
    "stg_ticket_sales": (("raw_ticket_sale_online", "raw_ticket_sale_gate"), S.ticket_sales, "event_id"),
    "stg_food_sales": (("raw_food_sale",), S.food_sales, "line_item_id"),
    "stg_gift_store_sales": (("raw_gift_store_sale",), S.gift_store_sales, "line_item_id"),
}
FACT_SOURCES = {
    "fact_park_entry": "stg_park_entry",
    "fact_queue_entry": "stg_queue_entry",
    "fact_ticket_sale": "stg_ticket_sales",
    "fact_food_sale": "stg_food_sales",
    "fact_gift_store_sale": "stg_gift_store_sales",
}


class FailedTests(RuntimeError):
    """Raised when data tests failed and the run was to stop on failures."""


MARK_COLUMNS = "table_name string, loaded_at timestamp"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back (with its schema, so an empty batch reads too)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """The warehouse folder as seen by one run.

    A table read once is reused for the rest of the run (each read lists
    every partition folder); create a new view for each run.  ``catalog`` is
    the prefix of the catalog schemas that list this warehouse (see
    ``catalog.bootstrap``), if others read its tables there.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog
        self._tables: dict[str, DataFrame] = {}

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def listed(self, layer: str, table: str) -> str | None:
        """The table's name in the catalog, if the warehouse is listed there."""
        return None if self.catalog is None else f"{self.catalog}{layer}.{table}"

    @cached_property
    def schemas(self) -> dict[str, StructType]:
        """Columns of every table, so that a table without any rows yet can be read too."""
        return {table: rows.schema for _, table, rows, _ in table_shapes(self.spark)}

    def read(self, layer: str, table: str) -> DataFrame | None:
        p = self.path(layer, table)
        return self.spark.read.schema(self.schemas[table]).parquet(p) if path_exists(self.spark, p) else None

    def layer(self, name: str) -> str:
        return "raw" if name.startswith("raw_") else "core" if name.startswith(("stg_", "guests", "performance")) else "gold"

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = self.read(self.layer(name), name)
            self._tables[name] = self.spark.createDataFrame([], self.schemas[name]) if df is None else df
        return self._tables[name]

    def forget(self, name: str) -> None:
        """Drop a remembered read after the table was rewritten."""
        self._tables.pop(name, None)


def land_new_messages(spark: SparkSession, inputs_root: str, wh: Warehouse) -> None:
    """Stream the topic log into the lake until caught up (the checkpoint remembers offsets)."""
    stream = Ev.read_topic_files(spark, inputs_root, pattern="park_messages.parquet")
    Ev.land_messages(stream, f"{wh.root}/lake", f"{wh.root}/_checkpoints/land").awaitTermination()


def lake_objects(spark: SparkSession, inputs: Inputs, wh: Warehouse, run_time: dt.datetime) -> DataFrame:
    """Lake objects written before the run: the landed-objects table and the landed messages.

    A landed message is one stored (object key, payload) record; its key gets
    a digest of the payload before ``.json`` so that two versions of an event
    are two objects, still routed by name like any lake file.
    """
    given = inputs.lake_objects.filter(F.col("last_modified") < F.lit(run_time).cast("timestamp"))
    landed = Ev.read_lake(spark, f"{wh.root}/lake").select(
        F.concat(
            F.regexp_replace("object_key", r"\.json$", ""), F.lit("."), F.sha2("payload", 256),
            F.lit(".json"),
        ).alias("object_key"),
        F.encode("payload", "UTF-8").alias("body"),
        F.length("payload").cast("bigint").alias("size_bytes"),
        F.lit(run_time).cast("timestamp").alias("last_modified"),
    )
    return given.unionByName(landed)


def load_bronze(spark: SparkSession, objects: DataFrame, wh: Warehouse, run_time: dt.datetime) -> dict[str, int]:
    """Append every not-yet-loaded object to its bronze table; record all processed objects."""
    log_path = wh.path("raw", "_loaded_files")
    fresh = I.new_files(objects, I.loaded_log(spark, log_path))
    stamp = F.lit(run_time).cast("timestamp")
    checked = B.all_bronze_rows(fresh).withColumn("loaded_at", stamp)
    # This run's checked batch, read by every table below.
    batch = stage(checked, wh.path("raw", "_batch"))
    added = {spec.table: 0 for spec in BRONZE_SPECS}
    if batch.isEmpty():
        return added  # a retried run finds nothing new
    since = min(I.first_modified(fresh), run_time.date())
    for spec in BRONZE_SPECS:
        added[spec.table] = B.append_bronze(B.split_bronze(batch, spec), wh.path("raw", spec.table), since)
    rejects = batch.filter("_reason IS NOT NULL").selectExpr(
        "object_key", "target_table", "_reason AS reason", "_field AS field"
    )
    B.append_rejects(rejects, wh.path("raw", "_rejects"))
    I.record_loaded(spark, log_path, batch)
    return added


def merge_silver(spark: SparkSession, wh: Warehouse) -> None:
    """Merge bronze rows loaded after each silver table's mark."""
    for name, (inputs, model, key) in SILVER_MODELS.items():
        target = wh.read("core", name)
        deltas = []
        mark = None if target is None else target.agg(F.max("loaded_at")).first()[0]
        for t in inputs:
            bronze = wh.table(t)
            if mark is not None:
                # The load-date partitions before the mark's day cannot hold newer rows.
                bronze = bronze.filter(F.col("load_date") >= F.lit(mark.date()))
            deltas.append(I.after_mark(bronze.drop("load_date"), target, "loaded_at", "loaded_at"))
        batch = stage(model(*deltas), f"{wh.root}/core/_batch_{name}")
        if target is None or not batch.isEmpty():
            I.merge_into_partitions(spark, wh.path("core", name), batch, key, "event_date", table=wh.listed("core", name))


def seed_dimensions(spark: SparkSession, inputs: Inputs, wh: Warehouse) -> G.Dimensions:
    """Insert each dimension's rows only when its table is empty or missing."""
    parks = D.dim_park(inputs.park_sites)
    seeds = {
        "dim_park": parks.withColumn("created_at", F.current_timestamp()),
        "dim_ride": D.dim_ride(inputs.park_sites, parks),
        "dim_ticket_type": D.dim_ticket_type(inputs.ticket_catalog),
        "dim_date": D.dim_date(spark),
    }
    for name, seed in seeds.items():
        current = wh.read("gold", name)
        rows = seed if current is None else D.seed_if_empty(current, seed)
        rows.write.mode("append").parquet(wh.path("gold", name))
    return G.Dimensions(*(wh.table(n) for n in seeds))


def read_marks(spark: SparkSession, wh: Warehouse) -> dict[str, dt.datetime]:
    """The latest load time that each gold table has merged."""
    path = wh.path("gold", "_marks")
    if not path_exists(spark, path):
        return {}
    latest = spark.read.schema(MARK_COLUMNS).parquet(path).groupBy("table_name").agg(F.max("loaded_at").alias("loaded_at"))
    return {r["table_name"]: r["loaded_at"] for r in latest.collect()}


def record_mark(spark: SparkSession, wh: Warehouse, table: str, mark: dt.datetime) -> None:
    spark.createDataFrame([(table, mark)], MARK_COLUMNS).write.mode("append").parquet(wh.path("gold", "_marks"))


def merge_event_headers(spark: SparkSession, wh: Warehouse) -> None:
    """Merge the bronze rows loaded since the last merge into the event headers, one row per event."""
    mark = read_marks(spark, wh).get("event_header")
    parts = []
    for spec in BRONZE_SPECS:
        rows = wh.table(spec.table)
        if mark is not None:
            rows = rows.filter((F.col("load_date") >= F.lit(mark.date())) & (F.col("loaded_at") > F.lit(mark)))
        parts.append(rows.select("event_id", F.lit(spec.event_type).alias("event_type"), "loaded_at", "s3_file_name", "load_date"))
    batch = stage(B.latest_headers(reduce(DataFrame.unionByName, parts)), wh.path("gold", "_batch_event_header"))
    last = batch.agg(F.max("loaded_at")).first()[0]
    if last is not None:
        I.merge_into_partitions(spark, wh.path("gold", "event_header"), batch, "event_id", "load_date",
                                table=wh.listed("gold", "event_header"))
        record_mark(spark, wh, "event_header", last)


def merge_gold(spark: SparkSession, wh: Warehouse, dims: G.Dimensions) -> None:
    """Merge new silver rows into the facts; remove facts whose corrected row no longer matches.

    Each fact keeps a mark of its own, the latest load time it has merged.  A
    run that stops after the silver tables therefore leaves nothing behind: the
    next one starts from the facts' marks.
    """
    marks = read_marks(spark, wh)
    for fact, source in FACT_SOURCES.items():
        batch = wh.read("core", source)
        if fact in marks:
            batch = batch.filter(F.col("loaded_at") > F.lit(marks[fact]))
        last = batch.agg(F.max("loaded_at")).first()[0]
        if last is None and wh.read("gold", fact) is not None:
            continue  # no new silver rows, nothing to merge
        key = G.FACTS[fact][1]
        rows = G.build_fact(fact, batch, dims)
        gone = G.unmatched_rows(fact, batch, dims).select(F.col("row_key").alias(key))
        I.merge_into_partitions(spark, wh.path("gold", fact), rows, key, "date_id", deletes=gone,
                                table=wh.listed("gold", fact))
        if last is not None:
            record_mark(spark, wh, fact, last)


def run_tests(spark: SparkSession, inputs: Inputs, wh: Warehouse, run_time: dt.datetime) -> DataFrame:
    """Run the 70 data tests over what changed in the warehouse and record the results of this run."""
    layers = {"raw": "load_date", "stg": "event_date", "fact": "date_id"}
    places = {t: (wh.path(wh.layer(t), t), layers[t.split("_")[0]]) for t in Q.TABLE_KEYS}
    stored = {t: place for t, place in places.items() if path_exists(spark, place[0])}
    states = T.update_states(spark, f"{wh.root}/tests/_states", lambda t: wh.read(wh.layer(t), t), stored)
    results = T.suite_results(states, inputs.park_sites, inputs.ticket_catalog)
    results.withColumn("run_time", F.lit(run_time).cast("timestamp")).write.mode("append").parquet(
        f"{wh.root}/tests"
    )
    return results


def run_hour(spark: SparkSession, inputs_root: str, warehouse_root: str, run_time: dt.datetime,
             land_messages: bool = True, stop_on_failures: bool = False, catalog: str | None = None) -> DataFrame:
    """One hourly run; returns the results of the data tests.

    ``catalog`` lists the warehouse in Spark's catalog, in schemas with this
    prefix (which may be empty).  Readers of those tables see each silver and
    gold partition whole while the run replaces it.

    With ``stop_on_failures`` the run raises when a test fails, after all
    results are recorded.
    """
    use_utc(spark)
    inputs = Inputs(spark, inputs_root)
    wh = Warehouse(spark, warehouse_root, catalog)
    if catalog is not None:
        bootstrap(spark, wh.root, catalog)
    if land_messages:
        land_new_messages(spark, inputs_root, wh)
    load_bronze(spark, lake_objects(spark, inputs, wh, run_time), wh, run_time)
    merge_event_headers(spark, wh)
    merge_silver(spark, wh)
    dims = seed_dimensions(spark, inputs, wh)
    merge_gold(spark, wh, dims)
    if catalog is not None:
        bootstrap(spark, wh.root, catalog)  # lists the partitions that the load appended
    tests = run_tests(spark, inputs, wh, run_time)
    if stop_on_failures:
        failed = [r.test for r in tests.filter("should_error").select("test").collect()]
        if failed:
            raise FailedTests(f"data tests failed: {', '.join(sorted(failed))}")
    return tests


def finish_guests(spark: SparkSession, wh: Warehouse) -> None:
    """Finish a replacement of the guest table that was interrupted."""
    path, staged = wh.path("core", "guests"), wh.path("core", "_next_guests")
    done = [path_exists(spark, f"{p}/_SUCCESS") for p in (path, staged)]
    if done == [False, True]:
        spark.read.schema(wh.schemas["guests"]).parquet(staged).write.mode("overwrite").parquet(path)
    wh.forget("guests")


def replace_guests(spark: SparkSession, wh: Warehouse, guests: DataFrame) -> None:
    """Replace the guest table by ``guests``, written beside the old table first."""
    stage(guests, wh.path("core", "_next_guests")).write.mode("overwrite").parquet(wh.path("core", "guests"))
    wh.forget("guests")


def refresh_guests(spark: SparkSession, wh: Warehouse, lines: DataFrame, events: DataFrame) -> DataFrame:
    """Merge guest files into the stored guest table and bring every guest's seen times up to date.

    ``events`` are all guest events as the silver tables hold them now, so a
    correction may move a seen time either way.  The next refresh finishes a
    replacement that was interrupted.
    """
    finish_guests(spark, wh)
    latest = Gu.guest_master_latest(Gu.guest_master_load(lines))
    merged = Gu.merge_guests(wh.table("guests"), latest, events)
    if latest.isEmpty() and wh.table("guests").isEmpty():
        raise RuntimeError("the guest table is empty after the refresh")
    replace_guests(spark, wh, merged)
    return wh.table("guests")


def guest_events(wh: Warehouse) -> DataFrame:
    """The guest events of the stored silver tables."""
    return Gu.guest_events([wh.table(t) for t in ("stg_park_entry", "stg_queue_entry", "stg_ticket_sales")],
                           [wh.table(t) for t in ("stg_food_sales", "stg_gift_store_sales")])


def build_all(m: ParkModel, wh: Warehouse) -> None:
    """Fill the event tables and guests of a new warehouse by one full build from the lake."""
    def store(rows: DataFrame, layer: str, name: str, partition: str) -> Callable[[], None]:
        return lambda: rows.hint("rebalance", F.col(partition)).write.partitionBy(partition).parquet(wh.path(layer, name))

    run_together([store(B.split_bronze(m.all_bronze, spec).withColumn("load_date", F.to_date("loaded_at")), "raw", spec.table, "load_date")
                  for spec in BRONZE_SPECS]
                 + [store(model(*[m.bronze(t) for t in sources]), "core", name, "event_date") for name, (sources, model, _) in SILVER_MODELS.items()])
    run_together([store(G.build_fact(fact, wh.table(source), m.dims), "gold", fact, "date_id") for fact, source in FACT_SOURCES.items()])
    merge_event_headers(m.spark, wh)
    replace_guests(m.spark, wh, Gu.merge_guests(wh.table("guests"), Gu.guest_master_latest(Gu.guest_master_load(m.inputs.guest_csv_lines)), guest_events(wh)))


def write_schedule(wh: Warehouse, schedule: DataFrame) -> None:
    """Replace the three schedule tables, and export each as CSV files."""
    tables = {"performances": (Sch.performances, "performance_id"), "performance_cast": (Sch.performance_cast, "id"),
              "performance_characters": (Sch.performance_characters, "id")}
    for name, (model, order) in tables.items():
        model(schedule).write.mode("overwrite").parquet(wh.path("core", name))
        wh.forget(name)
        export_csv(wh.table(name), f"{wh.root}/exports/{name}", [order])


def set_up(spark: SparkSession, inputs_root: str, warehouse_root: str, prefix: str = "") -> DataFrame:
    """Create all tables that are missing, fill the ones that do not come from events, and count every table's rows.

    A table that could not be created is printed and counts null.  Running it
    again changes nothing.
    """
    use_utc(spark)
    inputs, wh = Inputs(spark, inputs_root), Warehouse(spark, warehouse_root)
    created = bootstrap(spark, wh.root, prefix).collect()
    seed_dimensions(spark, inputs, wh)
    write_schedule(wh, inputs.show_schedule)
    refresh_guests(spark, wh, inputs.guest_csv_lines, guest_events(wh))
    counts = []
    for row in created:
        name = f"{prefix}{row.schema_name}.{row.table_name}"
        if row.status == "ok":
            spark.catalog.refreshTable(name)
            counts.append((row.schema_name, row.table_name, spark.table(name).count()))
        else:
            print(f"{name} was not created: {row.error}")
            counts.append((row.schema_name, row.table_name, None))
    return spark.createDataFrame(counts, "schema_name string, table_name string, row_count bigint")
