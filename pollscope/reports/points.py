"""Point earning and spending reports. A vote counts once per participant (voter or chosen user) whose points it affected."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from pollscope.functions import alias_columns
from pollscope.functions.numbers import percentage
from pollscope.operators.joins import attach_details, join_large
from pollscope.operators.ranking import build_leaderboards, top
from pollscope.plans.impressions import select_question_texts
from pollscope.plans.inputs import Inputs
from pollscope.plans.users import build_accounts
from pollscope.plans.vote_points import (
    OWNER_KEY,
    VOTE_POINT_SOURCES,
    select_vote_bookings,
    explode_vote_roles,
)
from pollscope.sources import Exports


def top_questions_by_points(
    spark: SparkSession, source_dir: str, target: str | None = None, size: int = 10
) -> DataFrame:
    """List the top questions by each of debit count, credit count, total points spent and distinct voters."""
    inputs = Inputs(spark, source_dir, target)
    aggs = alias_columns(
        use_count="sum(point_used_count)",
        gain_count="sum(non_negative_count)",
        use_sum="sum(point_used_total)",
        voters="count(DISTINCT user_id)",
    )
    questions = (
        inputs.vote_points()
        .filter("question_id IS NOT NULL")
        .groupBy("question_id")
        .agg(*aggs)
    )
    scores = {
        "use_count": "use_count",
        "gain_count": "gain_count",
        "use_sum": "-use_sum",
        "voters": "voters",
    }
    leaderboards = build_leaderboards(questions, scores, ["question_id"], size)
    return attach_details(
        leaderboards, select_question_texts(inputs["questions"]), "question_id"
    ).selectExpr(
        "ranking",
        "rank",
        "question_id",
        "question_text",
        "if(ranking = 'use_sum', use_sum, score) AS value",
    )


def _count_choices(vote_points: DataFrame) -> DataFrame:
    """Compute ``chosen_count`` for each (chosen user, point owner) pair."""
    choices = vote_points.filter("chosen_user_id IS NOT NULL")
    return choices.groupBy("chosen_user_id", "point_owner").agg(
        *alias_columns(chosen_count="count(*)")
    )


def most_chosen_users(
    spark: SparkSession, source_dir: str, target: str | None = None, size: int = 10
) -> DataFrame:
    """List the top (chosen user, point owner) pairs by votes received, with the chosen user's profile."""
    inputs = Inputs(spark, source_dir, target)
    order_by = [desc("chosen_count"), "chosen_user_id", "point_owner"]
    profiles = build_accounts(inputs).selectExpr(
        "user_id AS chosen_user_id", "gender", "school_type", "friend_count"
    )
    return attach_details(
        top(_count_choices(inputs.vote_points()), order_by, size),
        profiles,
        "chosen_user_id",
    )


def hourly_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the count and net amount of vote-related point transactions by hour of day."""
    votes, points = Exports(spark, source_dir).tables(*VOTE_POINT_SOURCES).values()
    return (
        select_vote_bookings(points)
        .groupBy(*OWNER_KEY, expr("hour(booked_at) AS hour"))
        .agg(*alias_columns(bookings="count(delta_point)", net="sum(delta_point)"))
        .transform(join_large, explode_vote_roles(votes), OWNER_KEY)
        .groupBy("hour")
        .agg(
            *alias_columns(
                booking_count="sum(bookings)", delta_point="coalesce(sum(net), 0)"
            )
        )
        .orderBy("hour")
    )


def point_user_shares(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Segment voters into point users and non-point users by whether the net points from their votes are positive."""
    segment_expr = "if(sum(point_gain_total + point_used_total) > 0, 'point_user', 'non_point_user')"
    voters = (
        Inputs(spark, source_dir, target)
        .vote_points()
        .groupBy("user_id")
        .agg(*alias_columns(segment=segment_expr))
    )
    segment_counts = voters.groupBy("segment").agg(
        *alias_columns(user_count="count(*)")
    )
    total_voters = F.sum("user_count").over(Window.partitionBy())
    return segment_counts.withColumn(
        "percentage", percentage("user_count", total_voters, 1)
    )
