"""Tests for reports on edge cases and empty exports, and for approximate results against exact values."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from pollscope.operators.sampling import sample_per_group
from pollscope.reports import (
    data_quality,
    estimates,
    friends,
    growth,
    purchases,
    questions,
    responses,
)
from pollscope.statements import get_statement
from tests import brute_force
from tests.support import NOON, run_sql, collect_sorted_tuples, vote


def withdrawal(log_id, created_at=NOON, reason=None):
    return {
        "id": log_id,
        "kind": "withdrawal",
        "created_at": created_at,
        "reason": reason,
    }


@pytest.fixture(scope="module")
def votes(each_source):
    votes_pdf = pd.read_parquet(f"{each_source}/vote_records.parquet")
    return votes_pdf.assign(month=votes_pdf.created_at.dt.strftime("%Y-%m"))


def test_cumulative_user_count_includes_months_without_votes(spark, exports_of):
    source_dir = exports_of(
        app_users=[{"id": 1, "created_at": datetime(2023, 4, 1)}, {"id": 2}],
        account_logs=[withdrawal(1, datetime(2023, 6, 30, 23, 59))] * 2,
        vote_records=[vote(1, 1, 2), vote(2, 1, 2, datetime(2023, 7, 1))],
    )
    assert collect_sorted_tuples(growth.monthly_vote_ratio(spark, source_dir)) == [
        ("2023-05", 1, 2, 50),
        ("2023-07", 1, 0, None),
    ]
    monthly_counts = collect_sorted_tuples(
        growth.monthly_signups_withdrawals(spark, source_dir)
    )
    assert monthly_counts == [("2023-04", 1, None, False), ("2023-05", 1, None, False)]


def test_withdrawals_with_same_timestamp_are_numbered_across_partitions(
    wide_spark, exports_of
):
    withdrawals = [withdrawal(log_id) for log_id in range(300)] + [
        withdrawal(0),
        withdrawal(900, datetime(2023, 1, 1)),
    ]
    result_df = data_quality.repeated_withdrawal_times(
        wide_spark, exports_of(account_logs=withdrawals)
    )
    assert collect_sorted_tuples(
        result_df, "occurrence", "id", "first_id", "is_copy"
    ) == [(n + 2, n, 0, n == 0) for n in range(300)]


def test_dropped_entries_are_published_with_first_drop_reason(
    spark, exports_of, warehouse
):
    source_dir = exports_of(
        questions=[{"id": 1, "question_text": ""}, {"id": 2}],
        question_sets=[
            {"id": 0, "user_id": 1, "question_piece_id_list": "[1, 2, 3, 4]"},
            {"id": 1, "user_id": 1, "question_piece_id_list": "[]"},
        ],
        question_pieces=[
            {"id": 1, "question_id": 1},
            {"id": 2, "question_id": 2},
            {"id": 3, "is_voted": None},
        ],
    )
    assert ("F", "kept", 1, 1) in collect_sorted_tuples(
        data_quality.impression_losses(spark, source_dir, warehouse.root)
    )
    assert collect_sorted_tuples(
        warehouse.read("dropped_entries"), "id_set", "question_piece_id", "outcome"
    ) == [
        (0, 2, "null_value"),
        (0, 3, "no_question"),
        (0, 4, "no_piece"),
        (1, None, "no_list"),
    ]


def test_negative_claim_delay_is_floored_to_whole_days(spark, exports_of):
    source_dir = exports_of(
        promotions=[
            {"id": 1, "title": "early", "created_at": "2023-05-02"},
            {"id": 2, "title": "open", "created_at": "?"},
        ],
        account_logs=[
            {"id": event_id, "kind": "receipt", "event_id": event_id}
            for event_id in (1, 2, 3)
        ],
    )
    actual = collect_sorted_tuples(
        purchases.promo_delay_stats(spark, source_dir),
        "title",
        "n",
        "min",
        "std",
        "mean_delay_days",
    )
    assert actual == [("early", 1, -1, None, -0.5), ("open", 0, None, None, None)]


def test_quartile_reports_include_empty_quartile(spark, exports_of):
    friend_counts = [0, 2, 3, 3, 3, 3, 7, 9]
    source_dir = exports_of(
        app_users=[
            {"id": n, "friend_id_list": str([1] * count)}
            for n, count in enumerate(friend_counts)
        ]
    )
    actual = collect_sorted_tuples(
        friends.friend_quartile_means(spark, source_dir),
        "quartile",
        "user_count",
        "mean_friend_count",
    )
    assert actual == [(1, 2, 1), (2, 4, 3), (3, 0, None), (4, 2, 8)]
    normality_df = friends.quartile_normality(spark, source_dir).where(
        "metric = 'vote_cnt'"
    )
    actual = collect_sorted_tuples(normality_df, "quartile", "n", "w", "any_non_normal")
    assert actual == [
        (1, 2, None, False),
        (2, 4, 1, False),
        (3, 0, None, False),
        (4, 2, None, False),
    ]


def test_quartile_normality_samples_large_quartiles(spark, warehouse):
    metric_exprs = [
        f"id % 89 + id % 97 AS {metric}" for metric in friends.TESTED_METRICS
    ]
    users_df = spark.range(24_000).selectExpr(
        "id AS user_id", "id AS friend_count", *metric_exprs
    )
    warehouse.publish("total_users", users_df)
    normality_pdf = friends.quartile_normality(
        spark, "/nowhere", warehouse.root
    ).toPandas()
    sample_pdf = sample_per_group(
        users_df.where("user_id < 6000"), "user_id", 5_000, seed=42
    ).toPandas()
    assert set(normality_pdf.n) == {5_000} and normality_pdf.is_non_normal.all()
    assert np.allclose(
        normality_pdf.w[normality_pdf.quartile == 1],
        brute_force.shapiro_w(sample_pdf.vote_cnt.to_numpy()),
    )


def test_derived_table_profile_matches_pandas(spark, each_source):
    profiles_by_table = (
        data_quality.derived_table_profile(spark, each_source)
        .toPandas()
        .groupby("table_name")
    )
    assert len(profiles_by_table) == 5
    for name, profile in profiles_by_table:
        table = run_sql(get_statement(name), each_source)
        table_pdf = table.to_pandas()
        profile = profile.set_index("column_name")
        assert profile.null_count.to_dict() == table_pdf.isna().sum().to_dict()
        assert set(profile.row_count) == {len(table_pdf)} and set(
            profile.duplicate_rows
        ) == {table_pdf.duplicated().sum()}
        numeric_columns = [
            field.name for field in table.schema if str(field.type).startswith("int")
        ]
        expected = (
            table_pdf[numeric_columns]
            .describe()
            .T.drop(columns="count")
            .reindex(profile.index)
        )
        assert np.allclose(profile.loc[:, "mean":], expected, equal_nan=True)


def test_day_report_publishes_stats_for_every_metric(spark, tiny_dir, warehouse):
    top_question = questions.day_report(spark, tiny_dir, warehouse.root).first()
    stats_by_column = {
        row.column_name: row for row in warehouse.read("day_report_stats").collect()
    }
    assert (
        len(stats_by_column) == 13
        and stats_by_column["vote_count"].max == top_question.vote_count
    )


def test_summary_reports_handle_empty_exports(spark, exports_of):
    source_dir = exports_of()
    assert collect_sorted_tuples(growth.participation_rates(spark, source_dir)) == [
        (0, 0, 0, 0, 0, None, None, None)
    ]
    assert collect_sorted_tuples(responses.response_time_stats(spark, source_dir)) == [
        (*[0] * 6, *[None] * 7)
    ]
    assert estimates.approx_participants(spark, source_dir).count() == 0


def test_participant_estimates_are_within_tolerance(spark, each_source, votes):
    votes_by_period = {"all": votes, **dict(iter(votes.groupby("month")))}
    actual = {
        row.period: tuple(row)[1:]
        for row in estimates.approx_participants(spark, each_source).collect()
    }
    assert actual == {
        period: (
            len(period_votes),
            *(
                pytest.approx(period_votes[column].nunique(), rel=0.03)
                for column in ("user_id", "chosen_user_id")
            ),
        )
        for period, period_votes in votes_by_period.items()
    }


def test_stored_daily_sketches_merge_over_arbitrary_periods(
    spark, each_source, warehouse, votes
):
    estimates.approx_participants(spark, each_source, warehouse.root)
    sketches_df = warehouse.read("participant_sketches")
    assert collect_sorted_tuples(sketches_df, "ds", "vote_count") == sorted(
        votes.created_at.dt.date.value_counts().items()
    )
    monday_totals = (
        estimates.participants_by_month(sketches_df.where("weekday(ds) = 0"))
        .where("period = 'all'")
        .first()
    )
    assert monday_totals.voter_count == pytest.approx(
        votes.user_id[votes.created_at.dt.weekday == 0].nunique(), rel=0.03
    )


def test_approx_quantiles_are_within_rank_error(spark, each_source, votes):
    response_hours = (
        (votes.answer_updated_at - votes.created_at) / pd.Timedelta(hours=1)
    ).dropna()
    actual = estimates.approx_response_quantiles(spark, each_source).collect()
    assert len(actual) == 4 * votes.month[response_hours.index].nunique()
    for month, percentile, n, estimate in actual:
        sorted_hours = np.sort(response_hours[votes.month == month])
        rank_bounds = np.clip(
            [
                np.floor(n * (percentile - 0.1) / 100),
                np.ceil(n * (percentile + 0.1) / 100),
            ],
            1,
            n,
        ).astype(int)
        assert (
            n == len(sorted_hours)
            and sorted_hours[rank_bounds[0] - 1] - 1e-9
            <= estimate
            <= sorted_hours[rank_bounds[1] - 1] + 1e-9
        )


@pytest.mark.parametrize("share", [0.001, 0.05])
def test_approx_frequent_choices_has_no_false_negatives(
    spark, each_source, votes, share
):
    """With the larger share, the sketch has fewer counters than there are users."""
    result_pdf = estimates.approx_frequent_choices(spark, each_source, share).toPandas()
    for dimension, column in {
        "chosen_user": "chosen_user_id",
        "question": "question_id",
    }.items():
        exact_counts = votes[column].value_counts()
        reported = result_pdf[result_pdf.dimension == dimension].set_index("item_id")
        assert (reported.total == exact_counts.sum()).all()
        assert set(
            exact_counts[exact_counts >= share * exact_counts.sum()].index
        ) <= set(reported.index)
        assert (
            (reported.estimated_count - exact_counts[reported.index])
            .between(0, share * exact_counts.sum() / 4)
            .all()
        )
