"""Source table registry that resolves table locations and enforces declared schemas on read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pollscope.session import run_concurrently
from pollscope.sources.schemas import DECLARED_COLUMNS, to_ddl


class SchemaError(ValueError):
    """Raised when a source table is missing a declared column."""


def resolve_read_schema(spark: SparkSession, name: str, location: str) -> str:
    """Return an export's inferred schema as DDL, with declared column types taking precedence.

    With an explicit schema, Spark fills missing columns with nulls, so the Parquet schema is validated first.
    """
    declared = DECLARED_COLUMNS[name]
    inferred = dict(spark.read.parquet(location).dtypes)
    missing = [column for column in declared if column not in inferred]
    if missing:
        raise SchemaError(
            f"{name} at {location} lacks the columns {', '.join(missing)}."
        )
    return to_ddl(inferred | declared)


class Exports:
    """Registry of the app's raw tables, accessed by name, e.g. ``exports["vote_records"]``.

    Each table is read from ``<source_dir>/<name>.parquet`` (a file or directory) unless overridden in ``locations``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.locations = {
            name: f"{source_dir}/{name}.parquet" for name in DECLARED_COLUMNS
        } | dict(locations or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            location = self.locations[name]
            self._opened[name] = self.spark.read.schema(
                resolve_read_schema(self.spark, name, location)
            ).parquet(location)
        return self._opened[name]

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the named tables, listing their files and validating their schemas concurrently."""
        run_concurrently(
            self.spark,
            self.__getitem__,
            [name for name in names if name not in self._opened],
        )
        return {name: self[name] for name in names}

    def log(self, kind: str) -> DataFrame:
        """Filter ``account_logs`` by ``kind``: payment, failed_payment, report, receipt or withdrawal."""
        return self["account_logs"].filter(col("kind") == kind)
