"""Correlations between user behaviour metrics."""

from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from pollscope.functions import alias_columns
from pollscope.functions.lists import json_length
from pollscope.functions.numbers import correlation, linear_regression_aggs
from pollscope.operators.joins import join_dimension, union_all
from pollscope.operators.summaries import exact_quantiles
from pollscope.plans.inputs import Inputs
from pollscope.session import materialize
from pollscope.sources import Exports


def _count_votes_per_user(vote_points: DataFrame) -> DataFrame:
    """Count each user's vote-point rows as the voter (``vote_count``) and as the chosen user (``chosen_count``)."""
    return (
        vote_points.selectExpr(
            "stack(2, user_id, true, chosen_user_id, false) AS (user_id, is_voter)"
        )
        .groupBy("user_id")
        .agg(
            *alias_columns(
                vote_count="count_if(is_voter)", chosen_count="count_if(NOT is_voter)"
            )
        )
    )


def correlation_matrix(df: DataFrame, measures: list[str]) -> DataFrame:
    """Compute ``n`` and the Pearson ``correlation`` for every ordered pair of ``measures`` in a single pass."""
    pairs = list(combinations_with_replacement(sorted(measures), 2))
    stats = df.agg(
        *alias_columns(
            n="count(*)", correlations=array(*[correlation(a, b) for a, b in pairs])
        )
    )
    cells = [
        f"'{a}', '{b}', n, correlations[{pairs.index((min(a, b), max(a, b)))}]"
        for a, b in product(measures, repeat=2)
    ]
    return stats.selectExpr(
        f"stack({len(cells)}, {', '.join(cells)}) AS (measure_a, measure_b, n, correlation)"
    )


def chosen_votes_correlation(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Correlate votes received with votes cast, using one observation per (chosen user, point owner) pair."""
    vote_points = Inputs(spark, source_dir, target).vote_points()
    # Stack both roles so that one aggregation counts votes received (per owner) and votes cast (null owner).
    user_roles = vote_points.selectExpr(
        "stack(2, chosen_user_id, point_owner, user_id, NULL) AS (user_id, owner)"
    )
    counts = materialize(
        user_roles.filter("user_id IS NOT NULL").groupBy("user_id", "owner").count()
    )
    chosen_counts = counts.filter("owner IS NOT NULL").selectExpr(
        "user_id", "owner", "count AS chosen_count"
    )
    vote_counts = counts.filter("owner IS NULL").selectExpr(
        "user_id", "count AS vote_count"
    )
    observations = join_dimension(
        chosen_counts, vote_counts, "user_id", spread_by="owner"
    )
    return observations.agg(
        *alias_columns(
            n="count(*)", correlation=correlation("chosen_count", "vote_count")
        )
    )


def behaviour_correlations(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the correlation matrix of promotion claims, absolute net points and question impressions per user."""
    inputs = Inputs(spark, source_dir, target)
    actions = union_all(
        [
            inputs.promo_receipts().selectExpr("user_id", "1 AS claim"),
            inputs.vote_points().select(
                *alias_columns(
                    user_id="point_owner", net="point_gain_total + point_used_total"
                )
            ),
            inputs.impressions().selectExpr("user_id", "1 AS impression"),
        ]
    )
    measures = {
        "event_participation_count": "count(claim)",
        "total_point_used": "abs(coalesce(sum(net), 0))",
        "question_participation_count": "count(impression)",
    }
    user_metrics = (
        actions.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*alias_columns(**measures))
    )
    return correlation_matrix(user_metrics, list(measures))


def friends_activity_fit(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the correlation and linear regression of votes received and votes cast against friend count."""
    inputs = Inputs(spark, source_dir, target)
    user_metrics = (
        inputs["app_users"]
        .select(
            *alias_columns(user_id="id", friend_count=json_length("friend_id_list"))
        )
        .join(_count_votes_per_user(inputs.vote_points()), "user_id", "left")
        .fillna(0)
    )
    fits = [
        struct(
            lit(metric).alias("metric"), *linear_regression_aggs("friend_count", metric)
        )
        for metric in ("chosen_count", "vote_count")
    ]
    return user_metrics.agg(array(*fits).alias("fits")).select(inline("fits"))


def attendance_points_fit(
    spark: SparkSession, source_dir: str, kept_share: float = 0.99
) -> DataFrame:
    """Regress point balance on attendance days, excluding high-balance outliers that would dominate the fit."""
    users, attendance = (
        Exports(spark, source_dir).tables("app_users", "attendance").values()
    )
    point_limit = lit(exact_quantiles(users, "point", [kept_share])[0]).cast("double")
    attendance_counts = attendance.select(
        "user_id", json_length("attendance_date_list").alias("days")
    )
    return (
        users.selectExpr("id AS user_id", "point")
        .filter(col("point") < point_limit)
        .join(attendance_counts, "user_id", "left")
        .agg(
            point_limit.alias("point_limit"),
            *linear_regression_aggs("coalesce(days, 0)", "point"),
        )
    )


def purchases_chosen_fit(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the correlation and linear regression of votes received against purchase count, for buyers only."""
    inputs = Inputs(spark, source_dir, target)
    buyers = (
        inputs.log("payment")
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*alias_columns(purchases="count(*)"))
    )
    chosen_counts = (
        inputs.vote_points()
        .groupBy(expr("chosen_user_id AS user_id"))
        .agg(*alias_columns(choices="count(*)"))
    )
    return buyers.join(chosen_counts, "user_id", "left").agg(
        *linear_regression_aggs("purchases", "coalesce(choices, 0)")
    )
