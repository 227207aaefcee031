"""Incremental updates to published tables: merge, backfill and append."""

from collections.abc import Sequence
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, when

from pollscope import defaults
from pollscope.functions import alias_columns
from pollscope.functions.times import is_after_day, to_day, is_on_or_before_day
from pollscope.functions.vectors import array_literal
from pollscope.operators.joins import IdRangeFilter
from pollscope.plans.categories import build_question_labels
from pollscope.plans.impressions import (
    IMPRESSION_SOURCES,
    build_showings,
    join_pieces,
    explode_set_entries,
)
from pollscope.plans.journal import (
    ORIGIN_FILE,
    build_journal_entries,
    get_journal,
    build_affected_vote_points,
)
from pollscope.plans.question_metrics import METRIC_TYPES, compute_question_metrics
from pollscope.plans.users import build_user_profiles
from pollscope.plans.vote_points import (
    VOTE_POINT_SOURCES,
    drop_null_amounts,
    logs_up_to,
    sum_bookings,
)
from pollscope.session import materialize, run_concurrently, create_local_dataframe
from pollscope.sources import Exports, Warehouse
from pollscope.sources.schemas import to_ddl
from pollscope.sources.tables import AppendTable, DailyTable, KeyedTable, SortedLog

_METRICS_BY_DAY_SCHEMA = {
    "question_id": "bigint",
    "question_text": "string",
    "category_nlp": "string",
} | METRIC_TYPES
_ENTRY_TIME = "coalesce(created_at, booked_at)"


def merged_vote_points_table(warehouse: Warehouse) -> KeyedTable:
    """Return the target table of ``merge_vote_points``."""
    return KeyedTable(
        warehouse.spark, warehouse.path("vote_points_merged"), ["id", "join_case"]
    )


def _list_log_file_ids(exports: Exports) -> set[int]:
    """List the IDs of the current vote and booking files without reading their contents."""

    def list_file_ids(source: str) -> list[int]:
        files = exports.spark.read.format("binaryFile").load(
            list(map(unquote, exports[source].inputFiles()))
        )
        return [file_id for (file_id,) in files.selectExpr(ORIGIN_FILE).collect()]

    return set().union(
        *run_concurrently(exports.spark, list_file_ids, VOTE_POINT_SOURCES)
    )


def _is_in_files(file_id_expr: str, file_ids: set[int]) -> Column:
    return (
        expr(f"{file_id_expr} IN ({', '.join(f'{file_id}L' for file_id in file_ids)})")
        if file_ids
        else lit(False)
    )


def _append_to_journal(
    journal: SortedLog, entries: DataFrame, run_day: date
) -> set[int]:
    """Append entries up to the run day and return the IDs of files with later entries, using a single scan."""
    observation = Observation()
    pending_files = collect_set(
        when(is_after_day(_ENTRY_TIME, run_day), col("origin_file"))
    )
    journal.append(
        entries.observe(observation, pending_files.alias("files")).filter(
            is_on_or_before_day(_ENTRY_TIME, run_day)
        ),
        run_day,
    )
    return set(observation.get["files"])


def merge_vote_points(exports: Exports, warehouse: Warehouse, run_day: date) -> None:
    """Upsert new rows since the last completed run into the vote-point table. The result matches a full rebuild.

    A row is new if it is dated after that run or comes from a previously unseen file, regardless of its date. Files
    without new rows are skipped. The checkpoint is written last, so an interrupted run can be retried, and reruns
    are idempotent. ``merged_on`` is the first run day that covers a row's vote and bookings.
    """
    checkpoint = warehouse.table("vote_points_merged_runs")
    journal = get_journal(warehouse, "vote_points_merged")
    completed_days, last_day_by_file = (
        checkpoint.read().first() if checkpoint.live_versions() else ([], {})
    )
    last_run_day = max(completed_days, default=date.min)
    if run_day <= last_run_day:
        return
    file_ids = _list_log_file_ids(exports)
    new_files = file_ids - set(last_day_by_file)
    pending_files = {
        file_id
        for file_id, last_day in last_day_by_file.items()
        if last_day > last_run_day
    }
    is_new = _is_in_files(ORIGIN_FILE, new_files) | is_after_day(
        "created_at", last_run_day
    )
    logs = [
        df.filter(_is_in_files(ORIGIN_FILE, new_files | pending_files) & is_new)
        for df in logs_up_to(exports)
    ]
    still_pending = _append_to_journal(journal, build_journal_entries(*logs), run_day)

    run_days = [*completed_days, run_day]
    is_valid = _is_in_files("origin_file", file_ids) & is_on_or_before_day(
        _ENTRY_TIME, run_day
    )
    last_day = to_day("greatest(created_at, last_booked_at)")
    covering_run_days = F.filter(
        array_literal(map(str, run_days), "date"), lambda day: day >= last_day
    )
    updates = build_affected_vote_points(journal, is_valid).select(
        "id",
        "join_case",
        "point_owner",
        to_day("created_at").alias("ds"),
        drop_null_amounts("delta_points").alias("delta_points"),
        covering_run_days[0].alias("merged_on"),
    )
    merged_vote_points_table(warehouse).upsert(updates, run_day)
    # A pending file has rows dated the next day or later. That lower bound is enough for the next run to read it.
    state = (
        run_days,
        {
            file_id: (
                run_day + timedelta(days=1) if file_id in still_pending else run_day
            )
            for file_id in file_ids
        },
    )
    checkpoint.publish(
        create_local_dataframe(
            exports.spark, [state], "run_days array<date>, last_days map<bigint, date>"
        ),
        run_day,
    )


def metrics_by_day_table(warehouse: Warehouse) -> DailyTable:
    """Return the daily question metrics table, where ``as_of`` is the run day each row was computed for."""
    schema = to_ddl(_METRICS_BY_DAY_SCHEMA | {"as_of": "date", "ds": "date"})
    return DailyTable(
        warehouse.spark, warehouse.path("question_metrics_by_day"), schema
    )


def _compute_metrics_as_of(
    exports: Exports, showings: DataFrame, vote_points: DataFrame, run_day: date
) -> DataFrame:
    showings_to_date = showings.filter(is_on_or_before_day("created_at_piece", run_day))
    metrics = compute_question_metrics(
        showings_to_date, vote_points, build_question_labels(exports), by_day=True
    )
    return metrics.withColumn("as_of", lit(run_day))


def publish_metrics_by_day(
    exports: Exports, warehouse: Warehouse, run_day: date
) -> None:
    """Publish the question metrics for all days up to the run day."""
    metrics = _compute_metrics_as_of(
        exports,
        build_showings(exports),
        sum_bookings(*logs_up_to(exports, run_day)),
        run_day,
    )
    metrics_by_day_table(warehouse).publish(metrics, run_day)


def backfill_metrics(
    exports: Exports,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    run_day: date,
) -> None:
    """Recompute the stored metrics for a date range, using all votes and bookings as of the run day.

    Sets, votes and bookings are filtered to the pieces in that range before any shuffle.
    """
    question_sets, pieces, _ = exports.tables(*IMPRESSION_SOURCES).values()
    votes, points = logs_up_to(exports, run_day)
    pieces = pieces.filter(
        is_after_day("created_at", first_day - timedelta(days=1))
        & is_on_or_before_day("created_at", last_day)
    )
    piece_filter = IdRangeFilter(pieces.select("id"))
    votes = piece_filter.narrow(votes, "question_piece_id")
    points = IdRangeFilter(votes.select("id")).narrow(points, "user_question_record_id")
    showings = join_pieces(
        piece_filter.narrow(explode_set_entries(question_sets), "question_piece_id"),
        pieces,
    )
    metrics = _compute_metrics_as_of(
        exports, showings, sum_bookings(votes, points), run_day
    )
    metrics_by_day_table(warehouse).replace_days(metrics, first_day, last_day)


def append_signups(
    profiles: DataFrame, warehouse: Warehouse, run_day: date
) -> AppendTable:
    """Append profiles created up to the run day that are not loaded yet, including those from missed runs."""
    signups = profiles.filter(is_on_or_before_day("created_at", run_day)).withColumn(
        "loaded_on", lit(run_day)
    )
    table = AppendTable(
        warehouse.spark,
        warehouse.path("user_signups"),
        signups.schema.toDDL(),
        "user_id",
        "loaded_on",
    )
    table.append_new(signups)
    return table


def vote_points_upsert(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_days: Sequence[date] = defaults.MERGE_RUN_DAYS,
) -> DataFrame:
    """Merge the given run days in order and return the table, including each row's ``merged_on`` run day."""
    exports = Exports(spark, source_dir)
    warehouse = Warehouse(spark, target)
    for run_day in run_days:
        merge_vote_points(exports, warehouse, run_day)
    return merged_vote_points_table(warehouse).read()


def question_metrics_backfill(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    first_day: date = defaults.BACKFILL_FIRST_DAY,
    last_day: date = defaults.BACKFILL_LAST_DAY,
    run_day: date = defaults.RUN_DAY,
    base_run_day: date = defaults.BACKFILL_BASE_RUN_DAY,
) -> DataFrame:
    """Backfill a date range of question metrics with late-arriving votes and points, leaving other days unchanged.

    If the table does not exist in the target, it is first built as of ``base_run_day``.
    """
    exports = Exports(spark, source_dir)
    warehouse = Warehouse(spark, target)
    table = metrics_by_day_table(warehouse)
    if table.last_label() is None:
        publish_metrics_by_day(exports, warehouse, base_run_day)
    backfill_metrics(exports, warehouse, first_day, last_day, run_day)
    metric_cols = (
        "exposed_impressions",
        "vote_count",
        "point_used_count",
        "point_used_total",
        "point_gain_total",
    )
    return table.read().select(
        "ds", "question_id", "as_of", "category_nlp", *metric_cols
    )


def user_profiles_append(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_days: Sequence[date] = defaults.SIGNUP_RUN_DAYS,
) -> DataFrame:
    """Append new signups for the given run days in order and return each user with their load date."""
    profiles = materialize(build_user_profiles(Exports(spark, source_dir)))
    warehouse = Warehouse(spark, target)
    tables = [append_signups(profiles, warehouse, run_day) for run_day in run_days]
    return (
        tables[-1]
        .read()
        .select("user_id", "created_at", "school_id", "friend_count", "loaded_on")
    )
