"""Staging: stable snapshots of the exports for downstream steps."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pollscope.defaults import TRIGGER_TIME
from pollscope.functions import alias_columns
from pollscope.functions.times import to_day, get_run_day, is_on_or_before_day
from pollscope.operators.joins import union_all
from pollscope.operators.quality import count_rows
from pollscope.session import run_concurrently, unique_name
from pollscope.sources import Exports, Warehouse
from pollscope.sources.schemas import EXPORT_COLUMNS

LOG_TIME_COLUMNS = {"vote_records": "created_at", "point_history": "created_at"}


def stage_sources(exports: Exports, warehouse: Warehouse) -> None:
    """Create or replace one staging table per registered source. Nothing is written if any source lacks a column."""
    sources = exports.tables(*EXPORT_COLUMNS)
    run_concurrently(
        exports.spark, lambda name: warehouse.publish(name, sources[name]), sources
    )


def describe_catalogue(spark: SparkSession, database: str) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``column_count`` for every table in a Spark catalogue database."""
    table_rows = (
        spark.sql("SHOW TABLES IN IDENTIFIER(?)", [database])
        .filter("NOT isTemporary")
        .collect()
    )
    tables = {
        row.tableName: spark.table(f"{database}.{row.tableName}") for row in table_rows
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {len(df.columns)}" for name, df in tables.items()
    )
    return count_rows(tables).withColumn(
        "column_count", expr(f"CASE table_name {when_clauses} END")
    )


def stage_up_to_day(
    exports: Exports, warehouse: Warehouse, source: str, time_column: str, run_day: date
) -> DataFrame:
    """Overwrite ``staging_<source>`` with the source rows up to the run day, adding their date as ``ds``."""
    extract = (
        exports[source]
        .filter(is_on_or_before_day(time_column, run_day))
        .withColumn("ds", to_day(time_column))
    )
    return warehouse.publish(f"staging_{source}", extract, run_day)


def source_load(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    database: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Load every source into a staging table and return row and column counts for the tables in the database.

    Each load overwrites the previous one, so the counts match the sources regardless of the number of ``loads``.
    """
    exports = Exports(spark, source_dir)
    warehouse = Warehouse(spark, target, database or unique_name("staging"))
    for _ in range(loads):
        stage_sources(exports, warehouse)
    return describe_catalogue(spark, warehouse.database)


def run_day_extract(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    trigger: datetime = TRIGGER_TIME,
    time_columns: dict[str, str] | None = None,
) -> DataFrame:
    """Stage logs up to the trigger's run day, giving downstream steps a consistent cutoff, and summarise each day.

    ``time_columns`` maps each source to its timestamp column and defaults to the votes and point bookings.
    """
    exports = Exports(spark, source_dir)
    warehouse = Warehouse(spark, target)
    time_columns = time_columns or LOG_TIME_COLUMNS

    def stage_log(source: str) -> DataFrame:
        staged = stage_up_to_day(
            exports, warehouse, source, time_columns[source], get_run_day(trigger)
        )
        return staged.selectExpr(
            f"'{source}' AS source", "ds", f"{time_columns[source]} AS happened_at"
        )

    daily_aggs = alias_columns(
        row_count="count(*)", first_at="min(happened_at)", last_at="max(happened_at)"
    )
    return (
        union_all(run_concurrently(spark, stage_log, time_columns))
        .groupBy("source", "ds")
        .agg(*daily_aggs)
    )
