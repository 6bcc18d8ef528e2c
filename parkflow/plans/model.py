"""The layered model of one input folder: bronze, silver, dimensions and gold.

Each layer is a lazily built DataFrame, created once per ``ParkModel`` so
that a report reusing several layers gets a single plan.  Nothing is
computed until a caller runs an action; Catalyst prunes columns and pushes
key predicates into the lake scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from parkflow.plans import bronze as B
from parkflow.plans import dimensions as D
from parkflow.plans import gold as G
from parkflow.plans import silver as S
from parkflow.plans.specs import BRONZE_BY_TABLE
from parkflow.session import scratch_dir, use_utc
from parkflow.sources.inputs import Inputs


class ParkModel:
    def __init__(self, spark: SparkSession, root: str, shared_scan: bool = False, keep_layers: bool = False):
        """``shared_scan``: parse the lake once for all bronze tables and keep the
        result for the job; worth it when a job reads several tables.
        ``keep_layers``: also keep each silver table and fact once computed, for
        jobs that read the same layers many times (the data tests).

        Kept results are written as Parquet tables to a new folder under the
        session's checkpoint folder (shared storage on a cluster): reliable if an
        executor is lost, columnar for later reads, and the plans built on them
        start from the stored table instead of the whole lineage.
        """
        use_utc(spark)
        self.spark = spark
        self.inputs = Inputs(spark, root)
        self.shared_scan = shared_scan or keep_layers
        self.keep_layers = keep_layers
        self._bronze: dict[str, DataFrame] = {}
        self._scratch: str | None = None
        self._kept: list[str] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if self._scratch is None:
            self._scratch = scratch_dir(self.spark, "layers")
        path = f"{self._scratch}/t{len(self._kept)}"
        self._kept.append(path)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def all_bronze(self) -> DataFrame:
        # The typed fields serve every later layer; the documents themselves are not stored again.
        return self._keep(B.all_bronze_rows(self.inputs.lake_objects).drop("_doc"))

    # bronze
    def bronze(self, table: str) -> DataFrame:
        if table not in self._bronze:
            spec = BRONZE_BY_TABLE[table]
            if self.shared_scan:
                self._bronze[table] = B.split_bronze(self.all_bronze, spec)
            else:
                self._bronze[table] = B.bronze_table(self.inputs.lake_objects, spec)
        return self._bronze[table]

    # silver
    @cached_property
    def stg_park_entry(self) -> DataFrame:
        return S.park_entry(self.bronze("raw_park_entry"))

    @cached_property
    def stg_hotel_checkin(self) -> DataFrame:
        return S.hotel_checkin(self.bronze("raw_hotel_checkin"))

    @cached_property
    def stg_queue_entry(self) -> DataFrame:
        return S.queue_entry(self.bronze("raw_queue_entry"))

    @cached_property
    def stg_ticket_sales(self) -> DataFrame:
        return S.ticket_sales(self.bronze("raw_ticket_sale_online"), self.bronze("raw_ticket_sale_gate"))

    @cached_property
    def stg_food_sales(self) -> DataFrame:
        return S.food_sales(self.bronze("raw_food_sale"))

    @cached_property
    def stg_gift_store_sales(self) -> DataFrame:
        return S.gift_store_sales(self.bronze("raw_gift_store_sale"))

    def silver(self, table: str) -> DataFrame:
        key = f"_kept_{table}"
        if not self.keep_layers:
            return getattr(self, table)
        if key not in self.__dict__:
            self.__dict__[key] = self._keep(getattr(self, table))
        return self.__dict__[key]

    # dimensions
    @cached_property
    def dim_park(self) -> DataFrame:
        return D.dim_park(self.inputs.park_sites)

    @cached_property
    def dim_ride(self) -> DataFrame:
        return D.dim_ride(self.inputs.park_sites, self.dim_park)

    @cached_property
    def dim_ticket_type(self) -> DataFrame:
        return D.dim_ticket_type(self.inputs.ticket_catalog)

    @cached_property
    def dim_date(self) -> DataFrame:
        return D.dim_date(self.spark)

    @cached_property
    def dims(self) -> G.Dimensions:
        return G.Dimensions(self.dim_park, self.dim_ride, self.dim_ticket_type, self.dim_date)

    # gold
    FACT_SOURCES = {
        "fact_park_entry": "stg_park_entry",
        "fact_queue_entry": "stg_queue_entry",
        "fact_ticket_sale": "stg_ticket_sales",
        "fact_food_sale": "stg_food_sales",
        "fact_gift_store_sale": "stg_gift_store_sales",
    }

    def fact(self, name: str) -> DataFrame:
        key = f"_fact_{name}"
        if key not in self.__dict__:
            fact = G.build_fact(name, self.silver(self.FACT_SOURCES[name]), self.dims)
            self.__dict__[key] = self._keep(fact) if self.keep_layers else fact
        return self.__dict__[key]

    def unmatched(self, name: str) -> DataFrame:
        return G.unmatched_rows(name, self.silver(self.FACT_SOURCES[name]), self.dims)
