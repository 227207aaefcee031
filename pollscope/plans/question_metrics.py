"""Exposure, vote, skip and point metrics per question: daily for the dashboard and all-time for analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pollscope.defaults import RUN_DAY
from pollscope.functions import alias_columns
from pollscope.functions.points import mean_spent
from pollscope.functions.times import to_day, is_on_or_before_day
from pollscope.operators.joins import union_all
from pollscope.plans.categories import build_question_labels
from pollscope.plans.impressions import build_showings, publish_impressions
from pollscope.plans.job import JobReport, run_job
from pollscope.plans.vote_points import (
    build_vote_points,
    publish_vote_points,
    with_point_stats,
)
from pollscope.session import run_concurrently
from pollscope.sources import Exports, Warehouse

METRIC_TYPES = {
    "exposed_impressions": "bigint",
    "voted_users": "bigint",
    "skipped_users": "bigint",
    "vote_count": "bigint",
    "point_used_count": "bigint",
    "point_used_total": "bigint",
    "point_used_avg": "double",
    "point_gain_count": "bigint",
    "point_gain_total": "bigint",
    "vote_rate": "double",
    "skip_rate": "double",
    "point_used_rate": "double",
    "avg_votes_per_impression": "double",
}
METRICS = tuple(METRIC_TYPES)

_IMPRESSION_KEY = ("question_id", "user_id", "question_piece_id")
_POINT_SUMS = (
    "point_used_count",
    "point_used_total",
    "point_gain_count",
    "point_gain_total",
    "mean_spent",
)


def _aggregate_by_impression_key(
    showings: DataFrame, vote_points: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Sum the impression and vote-point measures per question, user and piece.

    Aggregating the union of both inputs instead of joining them avoids fan-out from duplicate keys on either side.
    """
    impressions = showings.selectExpr(
        *_IMPRESSION_KEY, *extra_cols, "1 AS impressions", "is_voted", "is_skipped"
    )
    matches = (
        vote_points.filter("question_id IS NOT NULL AND question_piece_id IS NOT NULL")
        .withColumn("mean_spent", mean_spent())
        .selectExpr(*_IMPRESSION_KEY, "1 AS matches", *_POINT_SUMS)
    )
    sum_cols = ("impressions", "is_voted", "is_skipped", "matches", *_POINT_SUMS)
    return (
        union_all([impressions, matches])
        .groupBy(*_IMPRESSION_KEY)
        .agg(
            *alias_columns(
                **{name: f"max({name})" for name in extra_cols},
                **{name: f"coalesce(sum({name}), 0)" for name in sum_cols},
            )
        )
        .filter("impressions > 0")
    )


def compute_question_metrics(
    showings: DataFrame, vote_points: DataFrame, labels: DataFrame, by_day: bool = False
) -> DataFrame:
    """Compute metrics per labelled question, also grouping by piece creation date (``ds``) if ``by_day`` is true.

    Point metrics and ``vote_count`` are computed over (impression, vote-point row) pairs matched on question, user
    and piece. A vote with bookings for both of its users yields two pairs, so ``vote_count`` can exceed
    ``voted_users``. An unmatched impression counts as one pair with no points.
    """
    date_cols = ["ds"] if by_day else []
    totals = alias_columns(
        exposed_impressions="sum(impressions)",
        voted_users="sum(is_voted)",
        skipped_users="sum(is_skipped)",
        vote_count="sum(is_voted * greatest(matches, 1))",
        pairs="sum(impressions * greatest(matches, 1))",
        **{name: f"sum(impressions * {name})" for name in _POINT_SUMS},
    )
    ratios = alias_columns(
        point_used_avg="mean_spent / pairs",
        vote_rate="voted_users / exposed_impressions",
        skip_rate="skipped_users / exposed_impressions",
        point_used_rate="point_used_count / exposed_impressions",
        avg_votes_per_impression="voted_users / exposed_impressions",
    )
    totals_by_key = _aggregate_by_impression_key(
        showings.withColumn("ds", to_day("created_at_piece")), vote_points, date_cols
    )
    metrics = (
        totals_by_key.groupBy(*date_cols, "question_id")
        .agg(*totals)
        .select("*", *ratios)
    )
    # Join the question text after aggregating, when there is at most one row per question and day.
    return metrics.join(labels, "question_id").selectExpr(
        *date_cols, *labels.columns, *METRICS
    )


def build_total_metrics(exports: Exports) -> DataFrame:
    """Build all-time metrics for every categorised question that has impressions."""
    labels = build_question_labels(exports).filter("category_nlp IS NOT NULL")
    return compute_question_metrics(
        build_showings(exports), build_vote_points(exports), labels
    )


def publish_metric_inputs(
    exports: Exports, warehouse: Warehouse, run_day: date
) -> None:
    """Publish the impressions and the vote points, unless the warehouse already has them for the run day."""
    upstream_jobs = {
        "question_impressions": publish_impressions,
        "vote_points_daily": publish_vote_points,
    }
    pending_jobs = [
        job
        for name, job in upstream_jobs.items()
        if not warehouse.is_published(name, run_day)
    ]
    run_concurrently(
        exports.spark, lambda job: job(exports, warehouse, run_day), pending_jobs
    )


def read_impressions_up_to(warehouse: Warehouse, run_day: date) -> DataFrame:
    """Read the published impressions whose piece was created on or before the run day."""
    return warehouse.read("question_impressions", covering=run_day).filter(
        is_on_or_before_day("created_at_piece", run_day)
    )


def publish_daily_metrics(
    exports: Exports,
    warehouse: Warehouse,
    run_day: date,
    text_categories: DataFrame | None = None,
    table: str = "question_metrics_daily",
) -> JobReport:
    """Run the daily job that rebuilds the metrics per day and question from published impressions and vote points.

    The vote points must come from the same run day, because a later snapshot would include future bookings.
    """
    impressions = read_impressions_up_to(warehouse, run_day)
    vote_points = warehouse.read_as_of("vote_points_daily", run_day)
    labels = build_question_labels(exports, text_categories)
    metrics = compute_question_metrics(
        impressions, with_point_stats(vote_points), labels, by_day=True
    )
    # Cluster by day so that single-day queries can skip other files using their min/max statistics.
    clustered = metrics.hint("rebalance", "ds").sortWithinPartitions("ds")
    inputs = {"question_impressions": impressions, "vote_points_daily": vote_points}
    inputs |= exports.tables("questions", "topics")
    return run_job(warehouse, table, clustered, inputs, run_day)


def question_metrics_daily(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Publish the dashboard's metrics per day and question, up to the run day.

    Impressions and vote points are published first unless the target already has them for the run day.
    """
    exports = Exports(spark, source_dir)
    warehouse = Warehouse(spark, target)
    publish_metric_inputs(exports, warehouse, run_day)
    return publish_daily_metrics(exports, warehouse, run_day).rows


def question_metrics_total(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Export all-time exposure, vote, skip and point metrics per categorised question."""
    return Warehouse(spark, target).publish(
        "question_metrics_total", build_total_metrics(Exports(spark, source_dir))
    )
