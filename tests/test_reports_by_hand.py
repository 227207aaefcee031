"""Tests for reports against hand-computed results on a small dataset with ties, nulls and self-votes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from pollscope.queries import all_queries
from tests.support import (
    NOON,
    axis,
    make_point_history_row,
    collect_sorted_tuples,
    vote,
    write_exports,
)

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
MAY_1 = date(2023, 5, 1)
MAY_2 = date(2023, 5, 2)
MAY_8 = date(2023, 5, 8)
OTHER = "기타"


def make_friendship_row(user_id, friend_id, created_at=NOON):
    return {
        "id": 0,
        "user_id": user_id,
        "friend_id": friend_id,
        "created_at": created_at,
    }


def make_event_row(kind, user_id, event_id=None):
    return {"id": 0, "kind": kind, "user_id": user_id, "event_id": event_id}


# Questions 1 and 2 have the same text, 4 to 7 match no topic, and 8 has no embedding.
QUESTIONS = [
    ("a", axis(1)),
    ("a", axis(1)),
    ("b", axis(2)),
    *((text, axis(9)) for text in "cdef"),
    ("vote", None),
]
# (question_id, is_voted) for each question piece.
PIECES = [
    (1, 1),
    (1, 0),
    (2, 1),
    (2, 1),
    (3, 1),
    (4, 1),
    (5, 0),
    (6, 0),
    (7, 1),
    (8, 1),
]
TABLES = {
    "app_users": [
        {"id": 1, "friend_id_list": "[2, 3]", "point": 10},
        {"id": 2, "friend_id_list": "[1]", "point": 30, "gender": "M"},
        {"id": 3, "friend_id_list": "[]", "point": 20, "ban_status": "W"},
        {
            "id": 4,
            "friend_id_list": "[1, 2, 3]",
            "point": 1_000,
            "created_at": NOON + 7 * DAY,
        },
    ],
    "attendance": [
        {"user_id": 1, "attendance_date_list": '["2023-05-08"]'},
        {
            "user_id": 2,
            "attendance_date_list": '["2023-04-30", "2023-05-07", "2023-5-9"]',
        },
    ],
    "friend_links": [
        *[
            make_friendship_row(1, 2),
            make_friendship_row(2, 1),
            make_friendship_row(2, 2),
            make_friendship_row(2, None),
            make_friendship_row(2, 77, None),
        ],
        *[
            make_friendship_row(77, 1, NOON + 7 * DAY - TICK),
            make_friendship_row(2, 3, NOON + 7 * DAY),
            make_friendship_row(4, 3),
            make_friendship_row(4, 77),
        ],
    ],
    "questions": [
        {"id": n, "question_text": text, "embedding": embedding}
        for n, (text, embedding) in enumerate(QUESTIONS, 1)
    ],
    "question_sets": [
        {"id": 1, "user_id": 1, "question_piece_id_list": str(list(range(10)))}
    ],
    "question_pieces": [
        {"id": n, "question_id": question_id, "is_voted": is_voted}
        for n, (question_id, is_voted) in enumerate(PIECES)
    ],
    "vote_records": [
        vote(1, 1, 2, question_id=1, question_piece_id=0),
        vote(2, 2, 2, question_id=3),
        vote(3, 2, 2, question_id=3),
        vote(4, 1, None, question_id=4),
        vote(5, 3, 99, NOON + DAY),
        vote(6, 2, 1, question_id=3),
        vote(7, 3, 1, question_id=2),
    ],
    # Expected vote-point rows: vote 1 has [5] for user 1 and [-10, -10] for user 2, self-vote 2 has [7] twice,
    # vote 4 has [0, null] for user 1, and vote 5 has [-3] for user 3. The last transaction belongs to neither
    # the voter nor the chosen user.
    "point_history": [
        make_point_history_row(1, 1, 1, 5),
        *[make_point_history_row(2, 2, 1, -10, NOON + HOUR)] * 2,
        make_point_history_row(3, 2, 2, 7),
        make_point_history_row(4, 1, 4, 0),
        make_point_history_row(5, 1, 4, None, NOON + 2 * HOUR),
        make_point_history_row(6, 3, 5, -3, NOON + DAY),
        make_point_history_row(7, 3, 1, 50),
    ],
    "promotions": [
        {"id": n, "title": title, "plus_point": 5, "created_at": None}
        for n, title in {1: "x", 2: "y", 3: None}.items()
    ],
    "account_logs": [
        *[
            make_event_row("receipt", user_id, event_id)
            for user_id, event_id in [
                (1, 2),
                (1, 2),
                (1, 1),
                (None, 1),
                (2, 3),
                (2, 404),
            ]
        ],
        *[make_event_row("payment", user_id) for user_id in (1, 2, 2, 2, None)],
    ],
}


def approx_pearson(x, y):
    return pytest.approx(np.corrcoef(x, y)[0, 1])


def line(x, y):
    return (len(x), approx_pearson(x, y), *map(pytest.approx, np.polyfit(x, y, 1)))


# Query name -> (columns to compare, expected rows).
EXPECTED = {
    "user_image_cards": ("*", [(1, "topic 1", 1, 2, 0.5), (2, "topic 1", 1, 1, 1)]),
    "category_summary": (
        "category_nlp question_count text_count mean_voted_users mean_vote_count mean_vote_rate mean_point_used_total",
        [
            ("topic 1", 2, 1, 1, 2, 0.5, -20),
            ("topic 2", 1, 1, 1, 1, 1, 0),
            (OTHER, 4, 4, 0.5, 0.5, 0.5, 0),
        ],
    ),
    "category_top_questions": (
        "category_nlp rank question_id",
        [
            ("topic 1", 1, 1),
            ("topic 2", 1, 3),
            (OTHER, 1, 4),
            (OTHER, 2, 7),
            (OTHER, 3, 5),
            (OTHER, 4, 6),
        ],
    ),
    "category_top_bottom": (
        "*",
        [("topic 1", 1, 1, 2), ("topic 2", 1, 1, 3), (OTHER, 4, 4, 1)],
    ),
    "weak_question_list": ("question_id position vote_rate", [(5, 1, 0)]),
    "top_questions_by_points": (
        "ranking rank question_id value",
        [
            *[
                ("gain_count", 1, 3, 2),
                ("gain_count", 2, 1, 1),
                ("gain_count", 3, 4, 1),
            ],
            *[("use_count", 1, 1, 2), ("use_count", 2, 3, 0), ("use_count", 3, 4, 0)],
            *[("use_sum", 1, 1, -20), ("use_sum", 2, 3, 0), ("use_sum", 3, 4, 0)],
            *[("voters", 1, 1, 1), ("voters", 2, 3, 1), ("voters", 3, 4, 1)],
        ],
    ),
    "most_chosen_users": (
        "*",
        [
            (1, 2, 2, 3, "M", "M", 1),
            (2, 2, 1, 1, "M", "M", 1),
            (3, 99, 3, 1, None, None, None),
        ],
    ),
    "hourly_points": ("*", [(12, 5, 16), (13, 2, -20), (14, 0, 0)]),
    "point_user_shares": ("*", [("non_point_user", 2, 66.7), ("point_user", 1, 33.3)]),
    "promo_participation": (
        "*",
        [(1, 1, "x", 5, 2, 5, 2, 1.5), (2, 2, "y", 5, 2, 5, 2, 1.5)],
    ),
    "top_buyers_and_claimers": (
        "*",
        [
            ("claims", 1, 1, 3),
            ("claims", 2, 2, 1),
            ("purchases", 1, 2, 3),
            ("purchases", 2, 1, 1),
        ],
    ),
    "run_day_extract": (
        "source ds row_count",
        [
            *[("point_history", MAY_1, 7), ("point_history", MAY_2, 1)],
            *[("vote_records", MAY_1, 6), ("vote_records", MAY_2, 1)],
        ],
    ),
    "user_profiles_append": (
        "user_id loaded_on",
        [(1, MAY_1), (2, MAY_1), (3, MAY_1), (4, date(2024, 5, 31))],
    ),
    "user_activity_split": (
        "*",
        [(1, "active"), (2, "active"), (3, "withdrawn"), (4, "inactive")],
    ),
    "chosen_votes_correlation": ("*", [(2, None)]),
    "friends_activity_fit": (
        "*",
        [
            ("chosen_count", *line([2, 1, 0, 3], [0, 4, 0, 0])),
            ("vote_count", *line([2, 1, 0, 3], [3, 2, 1, 0])),
        ],
    ),
    "attendance_points_fit": (
        "*",
        [(pytest.approx(970.9), *line([1, 3, 0], [10, 30, 20]))],
    ),
    "purchases_chosen_fit": ("*", [line([1, 3], [0, 4])]),
    "hourly_votes_skips": ("*", [(12, 7, 0, 10)]),
    "placeholder_impressions": (
        "is_placeholder impression_count question_count user_count vote_rate first_shown",
        [(False, 9, 7, 1, 2 / 3, NOON), (True, 1, 1, 1, 1, NOON)],
    ),
    "cohort_retention": (
        "*",
        [(MAY_1, 0, 3, 1, 3, 3, 1), (MAY_1, 1, 3, 1, 0, 1, 1 / 3)],
    ),
}
QUERIES = all_queries()


@pytest.fixture(scope="module")
def app(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("app"), **TABLES)


@pytest.fixture(scope="module")
def outcomes(spark, app):
    def run_query(name):
        return collect_sorted_tuples(
            QUERIES[name](spark, app), *EXPECTED[name][0].split()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(outcomes, name):
    assert outcomes[name].result() == EXPECTED[name][1]


def test_behaviour_correlations_treat_missing_activity_as_zero(spark, app):
    claims = [3, 1, 0]
    point_activity = [5, 6, 3]
    impressions = [10, 0, 0]
    actual = collect_sorted_tuples(
        QUERIES["behaviour_correlations"](spark, app).filter("measure_a < measure_b")
    )
    expected_pairs = [
        (claims, impressions),
        (claims, point_activity),
        (impressions, point_activity),
    ]
    assert [row[2:] for row in actual] == [
        (3, approx_pearson(*pair)) for pair in expected_pairs
    ]


def test_category_top_bottom_breaks_ties_by_lowest_question_id(spark, app):
    actual = collect_sorted_tuples(QUERIES["category_top_bottom"](spark, app, size=1))
    assert actual == [("topic 1", 1, 0, 1), (OTHER, 0, 1, 2)]


def test_onboarding_mission_counts_distinct_friends_strictly_before_user_deadline(
    spark, app, warehouse
):
    result_df = QUERIES["onboarding_mission"](spark, app, warehouse.root, friends=2)
    assert collect_sorted_tuples(result_df) == [(MAY_1, 3, 1, 1 / 3), (MAY_8, 1, 1, 1)]
    assert collect_sorted_tuples(
        warehouse.read("mission_winners"), "user_id", "friend_count"
    ) == [(1, 2), (4, 2)]


def test_question_reports_exclude_configured_placeholders(spark, app, warehouse):
    assert collect_sorted_tuples(
        QUERIES["hourly_votes_skips"](spark, app, placeholders=["vote", "a"])
    ) == [(12, 3, 0, 5)]
    top_questions_df = QUERIES["top_questions_votes_skips"](
        spark, app, size=1, placeholders=["a"]
    )
    assert collect_sorted_tuples(top_questions_df, "question_text") == [("b",), ("b",)]
    no_match_df = QUERIES["placeholder_impressions"](
        spark, app, warehouse.root, placeholders=["Vote"]
    )
    assert collect_sorted_tuples(no_match_df)[1] == (
        True,
        0,
        0,
        0,
        None,
        None,
        None,
        None,
    )
    assert warehouse.read("real_impressions").count() == 10


def test_full_history_is_exported_with_gzip(spark, app, tmp_path):
    assert QUERIES["vote_points_all"](spark, app, str(tmp_path)).count() == 6
    file_metadata = [
        pq.read_metadata(path)
        for path in Path(tmp_path).glob("vote_points_all/*/*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"GZIP"}
