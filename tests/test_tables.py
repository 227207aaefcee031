"""Test the analysis tables on small handwritten inputs, covering edge cases that break a naive join or filter."""

import math
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from pollscope.plans import (
    categories,
    impressions,
    promotions,
    question_metrics,
    users,
    vote_points,
)
from pollscope.session import create_local_dataframe
from pollscope.sources import Exports
from tests.support import (
    NOON,
    axis,
    make_point_history_row,
    get_physical_plan,
    collect_sorted_tuples,
    vote,
)

HOUR = timedelta(hours=1)


def test_strict_and_lenient_user_tables_drop_different_accounts(spark, exports_of):
    export_dir = exports_of(
        app_users=[
            {"id": 1, "friend_id_list": "[2, 2, 3]", "gender": ""},
            {"id": 2, "is_staff": 1},
            {"id": 3, "is_superuser": None},
            {"id": 4, "group_id": 99},
            {"id": 5, "point": None},
            {"id": 6, "group_id": 2},
            {"id": 7, "group_id": 3},
        ],
        attendance=[{"user_id": 6, "attendance_date_list": '["2023-05-01"]'}],
        class_groups=[{"id": 1}, {"id": 2, "school_id": 2}, {"id": 3, "grade": None}],
        schools=[{"id": 1}, {"id": 2, "address": "해외"}],
        vote_records=[vote(1, 1, 1)],
        point_history=[
            make_point_history_row(1, 1, None, -5),
            make_point_history_row(1, 1, None, -5),
            make_point_history_row(2, 1, 1, 0),
            make_point_history_row(3, 1, 1, None),
        ],
    )
    exports = Exports(spark, export_dir)
    strict_users = collect_sorted_tuples(
        users.build_user_profiles(exports),
        "user_id",
        "friend_count",
        "attendance_date_count",
    )
    assert strict_users == [(1, 3, 0), (6, 0, 1)]
    counter_cols = ("pointuse_cnt", "pointget_cnt", "vote_cnt", "chosen_cnt")
    assert collect_sorted_tuples(
        users.build_total_users(exports), "user_id", *counter_cols
    ) == [(1, 2, 0, 1, 1)]
    lenient_users = dict(
        collect_sorted_tuples(
            users.build_final_users(exports), "user_id", "school_grade"
        )
    )
    assert lenient_users == {1: "M_2", 3: "M_2", 5: "M_2", 6: "M_2", 7: None}


def test_transactions_are_collected_per_role_in_time_order_through_run_date(
    spark, exports_of
):
    export_dir = exports_of(
        vote_records=[
            vote(1, 10, 20),
            vote(2, 10, 10),
            vote(3, 10, None),
            vote(4, 10, 20, datetime(2024, 5, 1)),
        ],
        point_history=[
            make_point_history_row(3, 10, 1, 3),
            make_point_history_row(2, 10, 1, 2),
            make_point_history_row(2, 10, 1, 2),
            make_point_history_row(9, 10, 1, -1, NOON - HOUR),
            make_point_history_row(4, 10, 1, 99, datetime(2024, 5, 1)),
            make_point_history_row(5, 20, 1, None),
            make_point_history_row(6, 30, 1, 7),
            make_point_history_row(7, 10, 2, 5),
            make_point_history_row(8, 10, 4, 5),
        ],
    )
    assert collect_sorted_tuples(
        vote_points.vote_points_daily(spark, export_dir),
        "id",
        "join_case",
        "delta_points",
    ) == [
        (1, "chosen_user_id", None),
        (1, "user_id", [-1, 2, 2, 3]),
        (2, "chosen_user_id", [5]),
        (2, "user_id", [5]),
    ]
    full_history_df = vote_points.vote_points_all(spark, export_dir).filter("id = 1")
    assert collect_sorted_tuples(full_history_df, "point_owner", "delta_points") == [
        (10, [-1, 2, 2, 3, 99]),
        (20, [None]),
    ]


def test_nested_and_flat_arrays_produce_same_point_metrics(spark):
    rows = [(1, "a", [-200, 50, 0, -100]), (2, "a", None)]
    flat_df = create_local_dataframe(
        spark, rows, "id int, join_case string, delta_points array<bigint>"
    )
    nested_expr = "struct(transform(delta_points, x -> struct(x AS element)) AS list)"
    nested_df = flat_df.withColumn("delta_points", expr(nested_expr))
    expected = [
        (1, "a", [-200, 50, 0, -100], 4, 2, -300, -150, 1, 50, 2),
        (2, "a", [], 0, 0, 0, 0, 0, 0, 0),
    ]
    assert (
        collect_sorted_tuples(vote_points.point_metrics(flat_df))
        == collect_sorted_tuples(vote_points.point_metrics(nested_df))
        == expected
    )


def test_text_is_categorized_by_first_valid_embedding(spark, exports_of):
    vectors = [
        ("shared", axis(1, math.nan)),
        ("shared", axis(1)[:31]),
        ("shared", axis(4, 1e30)),
        ("shared", axis(5)),
        ("tie", [a + b for a, b in zip(axis(2), axis(3), strict=True)]),
        ("far", axis(9)),
        ("", axis(1, 0.0)),
        ("not encoded", None),
        (None, axis(1)),
    ]
    export_dir = exports_of(
        questions=[
            {"id": n, "question_text": text, "embedding": vector}
            for n, (text, vector) in enumerate(vectors)
        ]
    )
    result_df = categories.question_categories(spark, export_dir)
    assert collect_sorted_tuples(
        result_df, "question", "category_nlp", "max_similarity", "sim_1"
    ) == [
        ("", "기타", 0, 0),
        ("far", "기타", 0, 0),
        ("not encoded", None, None, None),
        ("shared", "topic 4", 1, 0),
        ("tie", "topic 2", pytest.approx(0.5**0.5), 0),
    ]


def test_metrics_join_impressions_to_vote_points_many_to_many(spark, exports_of):
    export_dir = exports_of(
        questions=[{"id": 1, "question_text": "not encoded"}],
        question_sets=[
            {"id": 1, "user_id": 10, "question_piece_id_list": "[1, 1, 2, 404]"}
        ],
        question_pieces=[
            {"id": 1, "question_id": 1},
            {"id": 2, "question_id": 1, "is_voted": 0, "is_skipped": 1},
        ],
        vote_records=[vote(1, 10, 20, question_id=1, question_piece_id=1)],
        point_history=[
            make_point_history_row(1, 10, 1, 5),
            make_point_history_row(2, 20, 1, -100),
            make_point_history_row(3, 20, 1, -200),
        ],
    )
    assert collect_sorted_tuples(
        question_metrics.question_metrics_daily(spark, export_dir)
    ) == [
        (
            date(2023, 5, 1),
            1,
            "not encoded",
            None,
            3,
            2,
            1,
            4,
            4,
            -600,
            -60,
            2,
            10,
            2 / 3,
            1 / 3,
            4 / 3,
            2 / 3,
        )
    ]
    assert question_metrics.question_metrics_total(spark, export_dir).count() == 0


def test_run_date_filter_is_pushed_down_with_one_shuffle_per_scan(wide_spark, tiny_dir):
    plan = get_physical_plan(
        vote_points.build_daily_vote_points(
            Exports(wide_spark, tiny_dir), date(2023, 5, 1)
        )
    )
    scan_count = plan.count(") Scan parquet")
    assert (
        scan_count
        == plan.count("LessThan(created_at,2023-05-02T00:00)")
        == plan.count(") Exchange")
        == 2
    )


def test_report_plans_prune_collect_list_and_unused_columns(spark, tiny_dir):
    plan = get_physical_plan(
        vote_points.build_vote_points(Exports(spark, tiny_dir))
        .groupBy("user_id")
        .count()
    )
    assert (
        "collect_list" not in plan
        and "delta_point" not in plan
        and "answer_status" not in plan
    )


@pytest.mark.parametrize(
    "build",
    [
        users.build_total_users,
        users.build_final_users,
        impressions.build_impressions,
        promotions.build_promo_receipts,
        categories.build_text_categories,
        question_metrics.build_total_metrics,
    ],
)
def test_published_table_plans_avoid_unscalable_operators(wide_spark, tiny_dir, build):
    plan = get_physical_plan(build(Exports(wide_spark, tiny_dir)))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|SinglePartition", plan
    )
