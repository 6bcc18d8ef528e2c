"""Access to the raw inputs: one Parquet dataset per table in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables a deployment receives, as named in an input folder.
RAW_TABLES = (
    "park_messages",
    "lake_objects",
    "guest_csv_lines",
    "show_schedule",
    "park_sites",
    "ticket_catalog",
    "menu_catalog",
)


class Inputs:
    """Reads ``<root>/<table>.parquet`` lazily; nothing is scanned until used."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def spread(self, name: str) -> DataFrame:
        """A CPU-heavy input spread over at least the cluster's default parallelism.

        Large inputs already scan as many splits and are returned as they are;
        only an input with fewer splits than cores (a few small files) is
        redistributed round-robin so that parsing runs on every core.  Filters
        on it are still pushed below the redistribution into the scan.
        """
        key = f"{name}#spread"
        if key not in self._cache:
            df = self.table(name)
            cores = self.spark.sparkContext.defaultParallelism
            split = int(self.spark.conf.get("spark.sql.files.maxPartitionBytes", str(128 << 20)).rstrip("b"))
            size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
            if size // max(split, 1) + 1 < cores:
                df = df.repartition(cores)
            self._cache[key] = df
        return self._cache[key]

    @property
    def lake_objects(self) -> DataFrame:
        return self.spread("lake_objects")

    @property
    def park_messages(self) -> DataFrame:
        return self.spread("park_messages")

    @property
    def guest_csv_lines(self) -> DataFrame:
        return self.table("guest_csv_lines")

    @property
    def show_schedule(self) -> DataFrame:
        return self.table("show_schedule")

    @property
    def park_sites(self) -> DataFrame:
        return self.table("park_sites")

    @property
    def ticket_catalog(self) -> DataFrame:
        return self.table("ticket_catalog")

    @property
    def menu_catalog(self) -> DataFrame:
        return self.table("menu_catalog")
