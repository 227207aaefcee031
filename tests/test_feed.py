import json
import random
from collections import Counter

import pytest

from pollscope.operators import two_hops
from pollscope.reports.feed import build_feeds, friend_suggestions
from pollscope.session import create_local_dataframe
from pollscope.sources import Exports
from tests.support import collect_sorted_tuples, vote


@pytest.mark.parametrize(
    "max_list, max_merged", [(1_000, 10_000), (12, 20), (0, 1_000)]
)
def test_feed_matches_brute_force_for_both_plans(
    wide_spark, exports_of, max_list, max_merged
):
    """The input is skewed: users 0 to 2 vote on most questions and are in many friend lists; user 3 lists everyone."""
    rng = random.Random(6)
    questions = [*range(40), None]
    questions_by_user = {
        user: rng.choices(questions, k=60 if user < 3 else rng.choice([0, 2, 9]))
        for user in range(70)
    }
    friends_by_user = {
        user: rng.choices(range(75), k=rng.choice([0, 1, 6]))
        + rng.sample(range(3), user % 3)
        for user in range(60)
    }
    friends_by_user[3] = list(range(70))
    votes = [
        (user, question)
        for user, questions in questions_by_user.items()
        for question in questions
    ]
    # The last friend list is synthetic, deliberately malformed JSON.
    friend_lists_json = {
        user: json.dumps(ids) for user, ids in friends_by_user.items()
    } | {60: "[0, 1] #old"}
    folder = exports_of(
        app_users=[
            {"id": user, "friend_id_list": text}
            for user, text in friend_lists_json.items()
        ],
        vote_records=[
            vote(vote_id, user, None, question_id=question)
            for vote_id, (user, question) in enumerate(votes)
        ],
    )

    expected = []
    for user, ids in friends_by_user.items():
        counts = Counter(
            q
            for friend in set(ids) - {user}
            for q in set(questions_by_user.get(friend, []))
            - {None, *questions_by_user[user]}
        )
        top_questions = sorted(
            counts, key=lambda question: (-counts[question], question)
        )[:5]
        expected += [
            (user, rank, question, counts[question])
            for rank, question in enumerate(top_questions, start=1)
        ]

    tables = Exports(wide_spark, folder).tables("app_users", "vote_records")
    assert (
        collect_sorted_tuples(
            build_feeds(**tables, size=5, max_list=max_list, max_merged=max_merged)
        )
        == expected
    )


def test_checkpoint_size_scales_with_top_items_not_vote_count(spark, monkeypatch):
    rng = random.Random(7)
    items_by_friend = {friend: rng.sample(range(9_000), 2_100) for friend in range(20)}
    friends_by_user = {user: rng.sample(range(20), 3) for user in range(300)}
    input_dfs = [
        create_local_dataframe(
            spark,
            [(a, b) for a, neighbours in adjacency.items() for b in neighbours],
            "a bigint, b bigint",
        )
        for adjacency in (friends_by_user, items_by_friend, {})
    ]
    checkpointed_dfs = []
    original_checkpoint = type(input_dfs[0]).checkpoint
    monkeypatch.setattr(
        type(input_dfs[0]),
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )

    expected = []
    for user, friends in friends_by_user.items():
        ranked_items = sorted(
            Counter(
                item for friend in friends for item in items_by_friend[friend]
            ).items(),
            key=lambda c: (-c[1], c[0]),
        )
        expected += [
            (user, rank, *entry) for rank, entry in enumerate(ranked_items[:5], start=1)
        ]
    assert (
        collect_sorted_tuples(two_hops.top_items_among_friends(*input_dfs, size=5))
        == expected
    )
    assert max(df.count() for df in checkpointed_dfs) <= len(expected)


def test_suggestions_exclude_friends_blocked_users_and_missing_accounts(
    spark, exports_of
):
    """Users 1 and 9 have the fewest friends. User 5 blocks user 1, user 1 blocks user 6, and id 404 has no account."""
    friend_lists = {1: [2, 3, 1], 2: [1, 3, 4, 5, 6, 7, 404], 3: [7, 7, 8, 5, 404]}
    friend_lists |= {user: [404] * (2 * user) for user in range(4, 9)} | {9: []}
    block_lists = {1: "[6]", 5: "[1]", 4: "[1, null]"}
    users = [
        {
            "id": user,
            "friend_id_list": str(ids),
            "block_user_id_list": block_lists.get(user),
        }
        for user, ids in friend_lists.items()
    ]
    assert collect_sorted_tuples(
        friend_suggestions(spark, exports_of(app_users=users)).filter("user_id = 1")
    ) == [
        (1, 1, 7, 2),
        (1, 2, 4, 1),
        (1, 3, 8, 1),
    ]


def sum_shuffle_bytes(node):
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return sum_shuffle_bytes(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return sum_shuffle_bytes(node.plan())
    node_bytes = (
        node.metrics().apply("shuffleBytesWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return node_bytes + sum(
        sum_shuffle_bytes(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_item_lists_shuffle_compactly_and_preserve_64_bit_ids(wide_spark):
    rng = random.Random(8)
    boundary_ids = [-(2**63), -1, 2**32, 2**63 - 1]
    items_by_friend = {
        friend: rng.sample(range(50_000), 1_000) + rng.sample(boundary_ids, 2)
        for friend in range(200)
    }
    friends_by_user = {user: rng.sample(range(200), 10) for user in range(150)}
    items_by_friend[200], friends_by_user[150] = [boundary_ids[0], boundary_ids[-1]], [
        200
    ]
    input_dfs = [
        create_local_dataframe(
            wide_spark,
            [(a, b) for a, neighbours in adjacency.items() for b in neighbours],
            "a bigint, b bigint",
        )
        for adjacency in (friends_by_user, items_by_friend, {})
    ]

    expected = []
    for user, friends in friends_by_user.items():
        ranked_items = sorted(
            Counter(
                item for friend in friends for item in items_by_friend[friend]
            ).items(),
            key=lambda c: (-c[1], c[0]),
        )
        expected += [
            (user, rank, *entry) for rank, entry in enumerate(ranked_items[:5], start=1)
        ]
    result_df = two_hops.top_items_among_friends(*input_dfs, size=5)
    assert sorted(map(tuple, result_df.collect())) == expected
    fanout_item_count = sum(
        len(items_by_friend[friend])
        for friends in friends_by_user.values()
        for friend in friends
    )
    assert (
        0
        < sum_shuffle_bytes(result_df._jdf.queryExecution().executedPlan())
        < 1.25 * fanout_item_count
    )
