"""Votes joined to the resulting bookings (point transactions) for the voter and the chosen user."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_size, when

from pollscope.defaults import TRIGGER_TIME
from pollscope.functions import alias_columns
from pollscope.functions.points import (
    point_metric_aggs,
    flatten_amounts,
    point_metrics_from_array,
    mean_spent,
)
from pollscope.functions.times import to_day, get_run_day, is_on_or_before_day
from pollscope.operators.joins import join_large
from pollscope.plans.job import JobReport, run_job
from pollscope.sources import Exports, Warehouse
from pollscope.sources.schemas import EXPORT_COLUMNS

VOTE_POINT_SOURCES = ("vote_records", "point_history")
VOTE_COLUMNS = tuple(EXPORT_COLUMNS["vote_records"])
OWNER_KEY = ["id", "point_owner"]


def explode_vote_roles(vote_records: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each vote into one row per participant, with the user as ``point_owner`` and role as ``join_case``."""
    stack_expr = "stack(2, user_id, 'user_id', chosen_user_id, 'chosen_user_id') AS (point_owner, join_case)"
    return vote_records.selectExpr(*VOTE_COLUMNS, *extra_cols, stack_expr).filter(
        "point_owner IS NOT NULL"
    )


def select_vote_bookings(point_history: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the bookings that reference a vote, with the vote ID as ``id``."""
    return point_history.filter("user_question_record_id IS NOT NULL").selectExpr(
        "user_question_record_id AS id",
        "user_id AS point_owner",
        "id AS booking_id",
        "created_at AS booked_at",
        "delta_point",
        *extra_cols,
    )


def drop_null_amounts(amounts_col: str) -> Column:
    """Remove nulls from an array of amounts, returning null if the result is empty."""
    non_null_amounts = array_compact(amounts_col)
    return when(array_size(non_null_amounts) > 0, non_null_amounts)


def logs_up_to(exports: Exports, run_day: date | None = None) -> list[DataFrame]:
    """Return the votes and bookings up to ``run_day``, or the full history if it is omitted."""
    logs = exports.tables(*VOTE_POINT_SOURCES).values()
    return [
        df.filter(is_on_or_before_day("created_at", run_day)) if run_day else df
        for df in logs
    ]


def join_bookings(roles: DataFrame, bookings: DataFrame) -> DataFrame:
    """Inner join vote roles to their bookings and aggregate ``delta_points`` and ``last_booked_at`` per role.

    ``delta_points`` holds the amounts, including nulls, ordered by booking time and then ID. Each side is shuffled
    once, by vote and owner, so highly active users do not cause skew. Unmatched bookings are dropped before the
    aggregation, so only arrays that appear in the result are held in memory.
    """
    amounts_expr = "sort_array(collect_list(struct(booked_at, booking_id, delta_point))).delta_point"
    matched = join_large(bookings, roles, OWNER_KEY)
    return matched.groupBy(*roles.columns).agg(
        *alias_columns(delta_points=amounts_expr, last_booked_at="max(booked_at)")
    )


def list_bookings(vote_records: DataFrame, point_history: DataFrame) -> DataFrame:
    """Build one vote-point row per vote and role with matching bookings. A self-vote has both roles."""
    return join_bookings(
        explode_vote_roles(vote_records), select_vote_bookings(point_history)
    )


def sum_bookings(vote_records: DataFrame, point_history: DataFrame) -> DataFrame:
    """Build vote-point rows with spent and earned metrics instead of amount arrays, which reports do not need."""
    owner_metrics = (
        select_vote_bookings(point_history)
        .groupBy(*OWNER_KEY)
        .agg(*point_metric_aggs("delta_point"))
    )
    return join_large(explode_vote_roles(vote_records), owner_metrics, OWNER_KEY)


def build_vote_points(exports: Exports) -> DataFrame:
    """Apply ``sum_bookings`` to the full history."""
    return sum_bookings(*logs_up_to(exports))


def build_daily_vote_points(exports: Exports, run_day: date) -> DataFrame:
    """Build the vote-point table as of a run day, with the vote date as ``ds`` and null amounts removed."""
    return list_bookings(*logs_up_to(exports, run_day)).select(
        *VOTE_COLUMNS,
        to_day("created_at").alias("ds"),
        drop_null_amounts("delta_points").alias("delta_points"),
        "point_owner",
        "join_case",
    )


def with_point_stats(vote_points: DataFrame) -> DataFrame:
    """Add spent and earned metrics to stored vote-point rows, accepting flat arrays or the nested export format."""
    amounts_type = vote_points.schema["delta_points"].dataType
    return (
        vote_points.withColumn(
            "delta_points", flatten_amounts("delta_points", amounts_type)
        )
        .select("*", *point_metrics_from_array("delta_points"))
        .withColumn("point_used_avg", mean_spent())
    )


def point_metrics(vote_points: DataFrame) -> DataFrame:
    """Return the flattened amounts array, its size, and spent and earned metrics for each stored vote-point row."""
    return with_point_stats(vote_points).select(
        "id",
        "join_case",
        "delta_points",
        array_size("delta_points").cast("bigint").alias("n_delta_points"),
        "point_used_count",
        "point_used_total",
        "point_used_avg",
        "point_gain_count",
        "point_gain_total",
        "non_negative_count",
    )


def publish_vote_points(
    exports: Exports, warehouse: Warehouse, run_day: date
) -> JobReport:
    """Run the daily job that overwrites the ``vote_points_daily`` table."""
    inputs = exports.tables(*VOTE_POINT_SOURCES)
    return run_job(
        warehouse,
        "vote_points_daily",
        build_daily_vote_points(exports, run_day),
        inputs,
        run_day,
    )


def vote_points_daily(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    trigger: datetime = TRIGGER_TIME,
) -> DataFrame:
    """Publish every vote up to the trigger's run day with the ordered bookings of its voter and its chosen user."""
    return publish_vote_points(
        Exports(spark, source_dir), Warehouse(spark, target), get_run_day(trigger)
    ).rows


def vote_points_all(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Export the full history of votes with their bookings, including null amounts, as gzip-compressed Parquet."""
    vote_points = list_bookings(*logs_up_to(Exports(spark, source_dir))).select(
        *VOTE_COLUMNS, "point_owner", "delta_points"
    )
    return Warehouse(spark, target).publish(
        "vote_points_all", vote_points, compression="gzip"
    )
