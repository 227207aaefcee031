"""Onboarding mission completion and retention for weekly signup cohorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr

from pollscope.functions import alias_columns
from pollscope.functions.lists import parse_date_array
from pollscope.functions.times import to_day, week_start
from pollscope.operators.joins import (
    broadcast_if_small,
    join_large,
    join_dimension,
    union_all,
)
from pollscope.sources import Exports, Warehouse

MISSION_FRIENDS = 32
MISSION_DAYS = 7


def build_mission_winners(
    app_users: DataFrame, friend_links: DataFrame, min_friends: int, days: int
) -> DataFrame:
    """Return the users who added at least ``min_friends`` distinct friends before ``days`` days had passed since signup.

    A link counts for both users. Self-links and links with a null friend id or timestamp are ignored.
    """
    if min_friends < 1:
        raise ValueError("The mission has to ask for at least one friend.")
    links = friend_links.filter("friend_id != user_id AND created_at IS NOT NULL")
    edges = links.selectExpr(
        "stack(2, user_id, friend_id, friend_id, user_id) AS (user_id, friend_id)",
        "created_at",
    )
    deadline = f"created_at + make_dt_interval({days:d})"
    users = app_users.select(
        *alias_columns(
            user_id="id", signup_week=week_start("created_at"), deadline=deadline
        )
    )
    eligible_edges = join_dimension(
        edges, users, "user_id", spread_by="friend_id"
    ).filter("created_at < deadline")
    counts = eligible_edges.groupBy("user_id", "signup_week").agg(
        *alias_columns(friend_count="count(DISTINCT friend_id)")
    )
    return counts.filter(col("friend_count") >= min_friends)


def _cohort_sizes(app_users: DataFrame, count_col: str) -> DataFrame:
    return app_users.groupBy(week_start("created_at").alias("signup_week")).agg(
        count("*").alias(count_col)
    )


def onboarding_mission(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    friends: int = MISSION_FRIENDS,
    days: int = MISSION_DAYS,
) -> DataFrame:
    """Compute the share of each weekly signup cohort that adds enough friends within ``days`` days of signup.

    The users who complete the mission and earn the reward are published as ``mission_winners``.
    """
    users, links = (
        Exports(spark, source_dir).tables("app_users", "friend_links").values()
    )
    winners = Warehouse(spark, target).publish(
        "mission_winners", build_mission_winners(users, links, friends, days)
    )
    completed = winners.groupBy("signup_week").agg(
        *alias_columns(completed_count="count(*)")
    )
    cohorts = (
        _cohort_sizes(users, "user_count")
        .join(completed, "signup_week", "left")
        .fillna(0)
    )
    return cohorts.withColumn(
        "completion_share", expr("completed_count / user_count")
    ).orderBy("signup_week")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of each signup cohort that attends or votes per week, counted from each user's signup date."""
    users, attendance, votes = (
        Exports(spark, source_dir)
        .tables("app_users", "attendance", "vote_records")
        .values()
    )
    attendance_days = attendance.select(
        "user_id",
        *alias_columns(days=parse_date_array("attendance_date_list"), is_vote="false"),
    )
    # Deduplicate vote dates before the join to signups, so even heavy voters have at most one entry per calendar day.
    vote_days = votes.groupBy("user_id").agg(
        *alias_columns(days=collect_set(to_day("created_at")), is_vote="true")
    )
    signups = users.select(
        *alias_columns(user_id="id", signup_day=to_day("created_at"))
    )
    week_offsets = "array_distinct(transform(days, day -> int(floor(datediff(day, signup_day) / 7))))"
    counts = (
        join_large(union_all([attendance_days, vote_days]), signups, "user_id")
        .select(
            "user_id",
            "is_vote",
            *alias_columns(
                signup_week=week_start("signup_day"),
                week_number=f"explode({week_offsets})",
            ),
        )
        .filter("week_number >= 0")
        .groupBy("user_id", "signup_week", "week_number")
        .agg(*alias_columns(attends="bool_or(NOT is_vote)", votes="bool_or(is_vote)"))
        .groupBy("signup_week", "week_number")
        .agg(
            *alias_columns(
                attending_users="count_if(attends)",
                voting_users="count_if(votes)",
                active_users="count(*)",
            )
        )
    )
    cohort_activity = counts.join(
        broadcast_if_small(_cohort_sizes(users, "cohort_size")), "signup_week"
    )
    return cohort_activity.orderBy("signup_week", "week_number").selectExpr(
        "signup_week",
        "week_number",
        "cohort_size",
        *counts.columns[2:],
        "active_users / cohort_size AS retention",
    )
