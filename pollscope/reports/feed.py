"""Recommendations based on the friend graph: home feed questions and friend suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode

from pollscope.functions.lists import parse_id_array
from pollscope.operators.joins import join_dimension, union_all
from pollscope.operators.two_hops import top_items_among_friends
from pollscope.plans.inputs import Inputs
from pollscope.reports.friends import build_friend_quartiles
from pollscope.session import materialize, run_concurrently, call_concurrently
from pollscope.sources import Exports


def _explode_user_list(app_users: DataFrame, list_col: str) -> DataFrame:
    """Explode an id list column into distinct (``user_id``, ``other``) pairs, excluding self-references."""
    other_id = explode(array_distinct(parse_id_array(list_col))).alias("other")
    return app_users.select(col("id").alias("user_id"), other_id).filter(
        "other != user_id"
    )


def build_feeds(
    app_users: DataFrame, vote_records: DataFrame, size: int, **limits: int
) -> DataFrame:
    """Return each user's top ``size`` questions by ``friend_voters``, passing ``limits`` to ``top_items_among_friends``."""
    voted_questions = materialize(
        vote_records.filter("question_id IS NOT NULL")
        .select("user_id", "question_id")
        .distinct()
    )
    feeds = top_items_among_friends(
        _explode_user_list(app_users, "friend_id_list"),
        voted_questions,
        voted_questions,
        size,
        **limits
    )
    return feeds.toDF("user_id", "rank", "question_id", "friend_voters")


def friend_poll_feed(spark: SparkSession, source_dir: str, size: int = 5) -> DataFrame:
    """Recommend questions each user has not voted on, ranked by how many of their friends have, then by lowest id."""
    return build_feeds(
        **Exports(spark, source_dir).tables("app_users", "vote_records"), size=size
    )


def friend_suggestions(
    spark: SparkSession, source_dir: str, target: str | None = None, size: int = 5
) -> DataFrame:
    """Suggest accounts to users in the bottom friend-count quartile, ranked by number of mutual friends.

    Excludes the user, their existing friends and accounts blocked in either direction. Ties are broken by lowest id.
    """
    inputs = Inputs(spark, source_dir, target)
    accounts = inputs["app_users"]
    target_users, friend_edges = call_concurrently(
        spark,
        lambda: build_friend_quartiles(inputs).filter("quartile = 1").select("user_id"),
        lambda: materialize(_explode_user_list(accounts, "friend_id_list")),
    )
    first_hop = materialize(friend_edges.join(target_users, "user_id", "semi"))
    second_hop = friend_edges.join(
        first_hop.selectExpr("other AS user_id").distinct(), "user_id", "semi"
    )
    candidates = join_dimension(
        second_hop,
        accounts.selectExpr("id AS other"),
        "other",
        spread_by="user_id",
        keys_like=friend_edges,
    )

    blocks = _explode_user_list(accounts, "block_user_id_list")
    bidirectional_blocks = blocks.selectExpr(
        "stack(2, user_id, other, other, user_id) AS (user_id, other)"
    )
    excluded = union_all(
        [
            first_hop,
            target_users.selectExpr("*", "user_id AS other"),
            bidirectional_blocks,
        ]
    )
    candidates, excluded = run_concurrently(
        spark, materialize, [candidates.select("user_id", "other"), excluded]
    )
    return top_items_among_friends(first_hop, candidates, excluded, size).toDF(
        "user_id", "rank", "candidate_id", "mutual_friends"
    )
