"""Daily pipeline that publishes five tables for a run day in dependency order."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pollscope.defaults import RUN_DAY
from pollscope.operators.joins import union_all
from pollscope.plans.impressions import publish_impressions
from pollscope.plans.job import JobReport
from pollscope.plans.question_metrics import publish_daily_metrics
from pollscope.plans.users import publish_total_users, publish_user_profiles
from pollscope.plans.vote_points import publish_vote_points
from pollscope.session import run_concurrently
from pollscope.sources import Exports, SchemaError, Warehouse
from pollscope.sources.tables import MissingTableError

log = logging.getLogger(__name__)

Job = Callable[[Exports, Warehouse, date], JobReport]

BASE_TABLES: dict[str, Job] = {
    "user_profiles": publish_user_profiles,
    "question_impressions": publish_impressions,
    "vote_points_daily": publish_vote_points,
}
DERIVED_TABLES: dict[str, Job] = {
    "total_users": publish_total_users,
    "question_metrics_daily": publish_daily_metrics,
}

RETRIES = 3
RETRY_DELAY_SECONDS = 5.0


def _run_with_retries(
    table: str, job: Callable[[], JobReport], retry_delay: float
) -> JobReport:
    """Run a job, retrying with linear backoff. Schema errors and missing input tables are not retryable."""
    for attempt in range(1, RETRIES + 1):
        try:
            return job()
        except (SchemaError, MissingTableError):
            raise
        except Exception:
            log.warning(
                "%s failed; retry %d of %d follows",
                table,
                attempt,
                RETRIES,
                exc_info=True,
            )
            time.sleep(retry_delay * attempt)
    return job()


def run_daily_jobs(
    exports: Exports,
    warehouse: Warehouse,
    run_day: date,
    stages: Sequence[Mapping[str, Job]] = (BASE_TABLES, DERIVED_TABLES),
    rebuild: bool = False,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> list[JobReport]:
    """Run the stages in order, publishing each stage's tables concurrently, and return reports for the jobs that ran.

    Tables that are already published for the run day are skipped unless ``rebuild`` is set, so calling this again
    resumes an interrupted run.
    """

    def run_job(entry: tuple[str, Job]) -> JobReport | None:
        table, job = entry
        if warehouse.is_published(table, run_day) and not rebuild:
            log.info("%s is already published for %s", table, run_day)
            warehouse.register(table)
            return None
        return _run_with_retries(
            table, lambda: job(exports, warehouse, run_day), retry_delay
        )

    return [
        report
        for stage in stages
        for report in run_concurrently(exports.spark, run_job, stage.items())
        if report
    ]


def summarize_daily_tables(warehouse: Warehouse) -> DataFrame:
    """Return each daily table's row count and distinct user count (distinct questions for the question metrics)."""

    def summarize_table(table: str) -> DataFrame:
        key_col = "question_id" if table == "question_metrics_daily" else "user_id"
        return warehouse.read(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key_col}) AS id_count",
        )

    return union_all(
        run_concurrently(warehouse.spark, summarize_table, BASE_TABLES | DERIVED_TABLES)
    )


def daily_run(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Publish the five daily tables for a run day, then read them back and summarize them.

    The run stops after the base tables and resumes using only the state in the target directory, as it does when the
    two stages are scheduled an hour apart.
    """
    initial_warehouse = Warehouse(spark, target_dir)
    run_daily_jobs(
        Exports(spark, source_dir), initial_warehouse, run_day, stages=[BASE_TABLES]
    )
    resumed_warehouse = Warehouse(spark, initial_warehouse.root)
    run_daily_jobs(Exports(spark, source_dir), resumed_warehouse, run_day)
    return summarize_daily_tables(resumed_warehouse)
