"""The warehouse where jobs publish tables for downstream jobs to read."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pollscope.session import new_scratch_path
from pollscope.sources.tables import MissingTableError, Table, qualify_path

log = logging.getLogger(__name__)

_UNDATED = "undated"


class Warehouse:
    """Tables under one root folder, which defaults to a new folder in the cluster's shared scratch space.

    If ``database`` is set, published tables are also registered in the Spark catalog for SQL and dashboards.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = qualify_path(spark, root or new_scratch_path(spark, "warehouse"))
        self.database = database
        if database:
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
                [database, self.root],
            )

    def path(self, name: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to a table that is fully replaced on each publish."""
        return Table(self.spark, self.path(name))

    def run_day(self, name: str) -> date | None:
        """Return the run day of a table's current version, or None if it is unpublished or undated."""
        label = self.table(name).last_label()
        return None if label in (None, _UNDATED) else date.fromisoformat(label)

    def is_published(self, name: str, run_day: date) -> bool:
        """Return whether the table's current version was published for ``run_day``."""
        return self.run_day(name) == run_day

    def read(self, name: str, covering: date | None = None) -> DataFrame:
        """Read a table's current version, raising ``MissingTableError`` if its run day is before ``covering``."""
        if covering and (self.run_day(name) or date.min) < covering:
            raise MissingTableError(
                f"{name} has not been published for {covering} yet."
            )
        return self.table(name).read()

    def read_as_of(self, name: str, run_day: date) -> DataFrame:
        """Read a point-in-time table, raising ``MissingTableError`` unless its run day is exactly ``run_day``."""
        if not self.is_published(name, run_day):
            raise MissingTableError(
                f"{name} is needed for {run_day}, but its run day is {self.run_day(name)}."
            )
        return self.table(name).read()

    def publish(
        self,
        name: str,
        df: DataFrame,
        run_day: date | None = None,
        compression: str | None = None,
    ) -> DataFrame:
        """Create or replace a table in a folder named after the run day, and return the data read back from it."""
        folder = self.table(name).publish(df, run_day or _UNDATED, compression)
        published_df = self.spark.read.schema(df.schema).parquet(folder)
        if self.database:
            self._point_catalogue_at(name, folder, published_df)
        log.info("Published %s at %s", name, folder)
        return published_df

    def register(self, name: str) -> None:
        """Register a table's current version in the catalog, in case a run failed between writing and registering."""
        if self.database:
            self._point_catalogue_at(
                name, self.table(name).live_versions()[0].path, self.read(name)
            )

    def _point_catalogue_at(
        self, name: str, folder: str, published_df: DataFrame
    ) -> None:
        """Create or update a catalog entry. The table is external, so altering or dropping it touches no files."""
        catalog = self.spark.catalog
        qualified_name = f"{self.database}.{name}"
        if catalog.tableExists(qualified_name):
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(f"{qualified_name} exists and was not published here.")
            if self.spark.table(qualified_name).dtypes == published_df.dtypes:
                self.spark.sql(
                    "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [qualified_name, folder]
                )
                catalog.refreshTable(qualified_name)
                return
            self.spark.sql("DROP TABLE IDENTIFIER(?)", [qualified_name])
        catalog.createTable(qualified_name, folder, "parquet", published_df.schema)
