"""Creating and listing the layered tables in Spark's catalog.

``bootstrap`` creates the three schemas and their tables when absent, with
column lists taken from the models themselves, so the catalog cannot drift
from the code.  A failure on one table is reported and the rest carry on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.plans import bronze as B
from parkflow.plans import dimensions as D
from parkflow.plans import gold as G
from parkflow.plans import schedule as Sch
from parkflow.plans import silver as S
from parkflow.plans.guests import GUEST_FIELDS
from parkflow.plans.specs import BRONZE_SPECS
from parkflow.session import path_exists

SCHEMAS = ("raw", "core", "gold")
SCHEDULE_COLUMNS = (
    "performance_id string, show_name string, show_type string, park string, venue string, duration_mins int, capacity int, "
    "float_count int, scheduled_start timestamp, scheduled_end timestamp"
)


def _empty_lake(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "object_key string, body binary, size_bytes bigint, last_modified timestamp")


def table_shapes(spark: SparkSession) -> list[tuple[str, str, DataFrame, str | None]]:
    """(schema, table, empty rows of the model, partition column) for every layered table."""
    lake = _empty_lake(spark)
    bronze = {s.table: B.bronze_table(lake, s) for s in BRONZE_SPECS}
    silver = {
        "stg_park_entry": S.park_entry(bronze["raw_park_entry"]),
        "stg_hotel_checkin": S.hotel_checkin(bronze["raw_hotel_checkin"]),
        "stg_queue_entry": S.queue_entry(bronze["raw_queue_entry"]),
        "stg_ticket_sales": S.ticket_sales(bronze["raw_ticket_sale_online"], bronze["raw_ticket_sale_gate"]),
        "stg_food_sales": S.food_sales(bronze["raw_food_sale"]),
        "stg_gift_store_sales": S.gift_store_sales(bronze["raw_gift_store_sale"]),
    }
    sites = spark.createDataFrame([], "site_name string, site_kind string, park string, site_type string, "
                                      "timezone string, list_pos bigint")
    catalog = spark.createDataFrame([], "ticket_type string, price_tier string, base_price decimal(10,2), "
                                        "price_variance decimal(10,2), list_pos bigint")
    parks = D.dim_park(sites)
    dims = G.Dimensions(parks, D.dim_ride(sites, parks), D.dim_ticket_type(catalog), D.dim_date(spark).limit(0))
    sources = {"fact_park_entry": "stg_park_entry", "fact_queue_entry": "stg_queue_entry",
               "fact_ticket_sale": "stg_ticket_sales", "fact_food_sale": "stg_food_sales",
               "fact_gift_store_sale": "stg_gift_store_sales"}
    load_date = F.to_date("loaded_at").alias("load_date")
    out = [("raw", t, df.select("*", load_date), "load_date") for t, df in bronze.items()]
    out += [("core", t, df, "event_date") for t, df in silver.items()]
    times = "first_seen_at timestamp, last_seen_at timestamp, created_at timestamp"
    schedule = spark.createDataFrame([], SCHEDULE_COLUMNS)
    out += [("core", n, df, None) for n, df in (
        ("guests", spark.createDataFrame([], ", ".join(f"{c} string" for c in GUEST_FIELDS) + ", " + times)),
        ("performances", Sch.performances(schedule)),
        ("performance_cast", spark.createDataFrame([], "id int, performance_id string, cast_id string, full_name string, role string")),
        ("performance_characters", spark.createDataFrame([], "id int, performance_id string, park string, character_name string")))]
    out += [("gold", "event_header", spark.createDataFrame(
        [], "event_id string, event_type string, loaded_at timestamp, s3_file_name string, load_date date"), "load_date")]
    out += [("gold", n, df, None) for n, df in
            (("dim_park", parks.withColumn("created_at", F.current_timestamp())), ("dim_ride", dims.ride), ("dim_ticket_type", dims.ticket_type), ("dim_date", dims.date))]
    out += [("gold", f, G.build_fact(f, silver[s], dims), "date_id") for f, s in sources.items()]
    return out


def bootstrap(spark: SparkSession, warehouse: str, prefix: str = "") -> DataFrame:
    """Create the schemas and tables under ``warehouse`` if absent; report each table's outcome.

    ``prefix`` goes before the schema names, so that one catalog can list
    several warehouses.  Partitions that a run has written since are added.
    """
    base = warehouse.rstrip("/")
    results = []
    for schema in SCHEMAS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{schema} LOCATION '{base}/{schema}'")
    for schema, table, rows, partition in table_shapes(spark):
        ddl = rows._jdf.schema().toDDL()
        part = f" PARTITIONED BY ({partition})" if partition else ""
        try:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {prefix}{schema}.{table} ({ddl}) USING parquet{part} "
                f"LOCATION '{base}/{schema}/{table}'"
            )
            if partition and path_exists(spark, f"{base}/{schema}/{table}"):
                spark.catalog.recoverPartitions(f"{prefix}{schema}.{table}")
            results.append((schema, table, "ok", None))
        except Exception as exc:  # report and carry on with the other tables
            results.append((schema, table, "failed", str(exc)))
    return spark.createDataFrame(results, "schema_name string, table_name string, status string, error string")


def list_tables(spark: SparkSession, schema: str) -> DataFrame:
    """The tables of one schema, sorted by type and name."""
    rows = [(t.name, t.tableType) for t in spark.catalog.listTables(schema)]
    df = spark.createDataFrame(rows, "table_name string, table_type string")
    return df.orderBy(F.col("table_type"), F.col("table_name"))


def full_refresh(spark: SparkSession, rows: DataFrame, table: str, declared: list[str]) -> None:
    """First build (or rebuild) of a catalog table: replace it with ``rows`` in its declared columns.

    Columns the model has beyond the declaration are dropped; a missing
    table is created in its schema's location.
    """
    out = G.conform_to_declared(rows, declared)
    if spark.catalog.tableExists(table):
        # Values go in by column name; columns that only the table has stay null.
        out = out.select(*[(F.col(f.name) if f.name in out.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in spark.table(table).schema])
        out.write.insertInto(table, overwrite=True)
    else:
        out.write.mode("overwrite").format("parquet").saveAsTable(table)
