"""Reports on votes and skips by question, user and time.

Impression reports accept ``placeholders``, the question texts to exclude. By default, none are excluded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from pollscope.defaults import REPORT_DAY, RUN_DAY
from pollscope.functions import alias_columns
from pollscope.operators.joins import attach_details, union_all
from pollscope.operators.ranking import build_leaderboards, top
from pollscope.operators.summaries import describe, value_shares
from pollscope.plans.inputs import Inputs
from pollscope.plans.question_metrics import METRICS, question_metrics_daily
from pollscope.plans.users import build_accounts
from pollscope.sources import Warehouse

# Texts the app displays for questions that have not been written yet.
PLACEHOLDER_TEXTS = ("vote", "")

_OUTCOME_COUNTS = ("vote_count", "skip_count", "total_count")
_VOTES_AND_SKIPS = {"votes": "vote_count", "skips": "skip_count"}


def _count_outcomes(impressions: DataFrame, by: Column | str) -> DataFrame:
    return impressions.groupBy(by).agg(
        *alias_columns(
            vote_count="sum(is_voted)",
            skip_count="sum(is_skipped)",
            total_count="count(*)",
        )
    )


def _outcomes_per_text(inputs: Inputs) -> DataFrame:
    """Count outcomes per question text, pre-aggregating by question ID to avoid joining text to every impression."""
    return (
        _count_outcomes(inputs.showings(), "question_id")
        .join(inputs.shown_texts(), "question_id")
        .groupBy("question_text")
        .agg(*alias_columns(**{column: f"sum({column})" for column in _OUTCOME_COUNTS}))
    )


def top_questions_votes_skips(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    size: int = 10,
    placeholders: Sequence[str] = (),
) -> DataFrame:
    """List the top question texts by vote count and by skip count."""
    outcomes = _outcomes_per_text(Inputs(spark, source_dir, target, placeholders))
    return build_leaderboards(outcomes, _VOTES_AND_SKIPS, ["question_text"], size).drop(
        "score"
    )


def question_answer_rates(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    size: int = 20,
    placeholders: Sequence[str] = (),
) -> DataFrame:
    """List the top question texts by impression count and by answer rate, breaking rate ties by most impressions."""
    rates = _outcomes_per_text(
        Inputs(spark, source_dir, target, placeholders)
    ).selectExpr(
        "question_text",
        "total_count AS shown_count",
        "vote_count / total_count AS answer_rate",
    )
    scores = {"shown": "shown_count", "rate": "answer_rate"}
    return build_leaderboards(
        rates, scores, [desc("shown_count"), "question_text"], size
    ).drop("score")


def top_users_votes_skips(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    size: int = 10,
    placeholders: Sequence[str] = (),
) -> DataFrame:
    """List the top users by vote count and by skip count, with their profile if the account still exists."""
    inputs = Inputs(spark, source_dir, target, placeholders)
    leaders = build_leaderboards(
        _count_outcomes(inputs.impressions(), "user_id"),
        _VOTES_AND_SKIPS,
        ["user_id"],
        size,
    )
    profiles = build_accounts(inputs).select(
        "user_id", "gender", "school_type", "friend_count", "attendance_date_count"
    )
    return attach_details(leaders.drop("score"), profiles, "user_id")


def hourly_votes_skips(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    placeholders: Sequence[str] = (),
) -> DataFrame:
    """Count votes and skips by the hour of day when the question set was created."""
    impressions = Inputs(spark, source_dir, target, placeholders).impressions()
    hourly_counts = _count_outcomes(impressions, expr("hour(created_at_set) AS hour"))
    # Sort the 24 rows in a single partition to avoid the sampling and shuffle of a distributed sort.
    return hourly_counts.coalesce(1).sortWithinPartitions("hour")


def impression_outcome_shares(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    placeholders: Sequence[str] = (),
) -> DataFrame:
    """Compute the distribution of impressions by vote flag, skip flag and question set status."""
    impressions = Inputs(spark, source_dir, target, placeholders).impressions()
    shares = value_shares(impressions, ["is_voted", "is_skipped", "status"])
    return shares.toDF("attribute", "value", "impression_count", "share")


def placeholder_impressions(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    placeholders: Sequence[str] = PLACEHOLDER_TEXTS,
) -> DataFrame:
    """Compare impression metrics for placeholder and real questions, with one row per group.

    Non-placeholder impressions are published as ``real_impressions``.
    """
    inputs = Inputs(spark, source_dir, target)
    flagged = inputs.impressions().withColumn(
        "is_placeholder", col("question_text").isin(list(placeholders))
    )
    real = inputs.warehouse.publish(
        "real_impressions", flagged.filter("NOT is_placeholder").drop("is_placeholder")
    )
    group_keys = spark.range(2, numPartitions=1).selectExpr("id = 1 AS is_placeholder")
    aggs = alias_columns(
        impression_count="count(question_id)",
        question_count="count(DISTINCT question_id)",
        user_count="count(DISTINCT user_id)",
        vote_rate="avg(is_voted)",
        skip_rate="avg(is_skipped)",
        first_shown="min(created_at_piece)",
        last_shown="max(created_at_piece)",
    )
    dfs = [
        real.withColumn("is_placeholder", lit(False)),
        flagged.filter("is_placeholder"),
        group_keys,
    ]
    return union_all(dfs).groupBy("is_placeholder").agg(*aggs)


def day_report(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    report_day: date = REPORT_DAY,
    run_day: date = RUN_DAY,
    size: int = 10,
) -> DataFrame:
    """List the top questions by vote count on ``report_day``, using the published question metrics.

    Summary statistics for each metric on that day are published as ``day_report_stats``. If the target's metrics
    are missing or older than ``run_day``, they are built for ``run_day`` first.
    """
    warehouse = Warehouse(spark, target)
    if (warehouse.run_day("question_metrics_daily") or date.min) < run_day:
        question_metrics_daily(spark, source_dir, warehouse.root, run_day)
    day_metrics = warehouse.read("question_metrics_daily").filter(
        col("ds") == report_day
    )
    warehouse.publish("day_report_stats", describe(day_metrics, METRICS), report_day)
    metric_columns = (
        "exposed_impressions",
        "vote_count",
        "vote_rate",
        "skip_rate",
        "point_used_total",
    )
    questions = day_metrics.select(
        "ds", "question_id", "question_text", "category_nlp", *metric_columns
    )
    return top(questions, [desc("vote_count"), "question_id"], size)
