"""Shared job runner that publishes a table and records input and output row counts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from pollscope.operators.quality import count_rows
from pollscope.session import call_concurrently
from pollscope.sources import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """The result of a job: the published table read back from storage, with input and output row counts."""

    table: str
    rows: DataFrame
    rows_read: dict[str, int]
    rows_written: int


def run_job(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    inputs: Mapping[str, DataFrame],
    run_day: date | None = None,
) -> JobReport:
    """Publish ``df`` as ``table`` and log the row counts of the output and each input."""
    observation = Observation()
    published_df, rows_read = call_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            table, df.observe(observation, count("*").alias("rows")), run_day
        ),
        lambda: dict(count_rows(inputs).collect()),
    )
    rows_written = observation.get["rows"]
    log.info("%s: wrote %d rows, read %s", table, rows_written, rows_read)
    return JobReport(table, published_df, rows_read, rows_written)
