"""Test the streaming jobs with late and out-of-order data, and with the last micro-batch replayed after a crash."""

from datetime import datetime, timedelta
from functools import partial
from itertools import count
from unittest.mock import Mock

import pytest

from pollscope.session import create_local_dataframe
from pollscope.sources.tables import KeyedTable
from pollscope.streaming import activity, points
from pollscope.streaming.landing import LandingZone
from tests.support import (
    NOON,
    make_point_history_row,
    count_plan_nodes,
    get_physical_plan,
    collect_sorted_tuples,
    vote,
    write_rows,
)

LONG_AGO = NOON - timedelta(days=200)


class CrashingLanding(LandingZone):
    """Landing zone that fails after a batch is written but before Spark commits it to the checkpoint."""

    def start(self, stream_df, table_path, write_batch):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("lost the machine")

        return super().start(stream_df, table_path, write_then_crash)


class CheckpointResettingLanding(LandingZone):
    """Landing zone that starts from a new checkpoint, so all files are reprocessed."""

    def start(self, stream_df, table_path, write_batch):
        return super().start(stream_df, f"{table_path}_anew", write_batch)


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Return a helper that writes one landing file per table and runs a job, optionally after a simulated crash."""
    file_ids = count()
    landing_dir = tmp_path / "landing"

    def run_job(start_query, crash=False, **tables):
        for table, rows in tables.items():
            write_rows(landing_dir / table / f"{next(file_ids)}.parquet", table, rows)
        if crash:
            with pytest.raises(Exception, match="lost the machine"):
                start_query(
                    CrashingLanding(spark, str(landing_dir)), warehouse
                ).awaitTermination()
        start_query(LandingZone(spark, str(landing_dir)), warehouse).awaitTermination()

    return run_job


def test_point_ingest_deduplicates_transactions_regardless_of_arrival_delay(
    deliver, warehouse, tmp_path
):
    old_row = make_point_history_row(1, 10, None, 5, LONG_AGO)
    zero_delta_row = make_point_history_row(2, 10, 7, 0)
    null_delta_row = make_point_history_row(3, 10, 7, None)
    deliver(points.start_point_ingest, point_history=[old_row, old_row, null_delta_row])
    deliver(
        points.start_point_ingest,
        crash=True,
        point_history=[zero_delta_row, old_row, null_delta_row],
    )
    ledger = points.ledger_table(warehouse)
    assert collect_sorted_tuples(ledger.read(), "id", "delta_point", "ds") == [
        (1, 5, LONG_AGO.date()),
        (2, 0, NOON.date()),
    ]
    assert collect_sorted_tuples(points.quarantine_table(warehouse).read(), "id") == [
        (3,)
    ]
    assert (tmp_path / "warehouse" / "point_ledger" / "ds=2023-05-01").is_dir()


def test_votes_join_transactions_regardless_of_arrival_order(deliver, warehouse):
    table = points.live_vote_points_table(warehouse)
    early_rows = [
        make_point_history_row(1, 10, 1, 5),
        make_point_history_row(2, 30, 2, 6),
    ]
    deliver(
        points.start_vote_points,
        vote_records=[vote(1, 10, 20)],
        point_history=early_rows,
    )
    assert collect_sorted_tuples(table.read(), "id", "delta_points") == [(1, [5])]
    late_rows = [
        make_point_history_row(1, 10, 1, 5),
        make_point_history_row(3, 10, 1, -1, LONG_AGO),
        make_point_history_row(4, 20, 1, None),
        make_point_history_row(5, 99, 1, 7),
    ]
    deliver(
        points.start_vote_points,
        crash=True,
        vote_records=[vote(2, 30, 30)],
        point_history=late_rows,
    )
    assert collect_sorted_tuples(table.read(), "id", "join_case", "delta_points") == [
        (1, "chosen_user_id", None),
        (1, "user_id", [-1, 5, 5]),
        (2, "chosen_user_id", [6]),
        (2, "user_id", [6]),
    ]


def test_stream_skips_lookup_on_first_batch_and_origin_check_within_checkpoint(
    deliver, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "upsert", mock_upsert := Mock())
    deliver(
        points.start_vote_points,
        vote_records=[vote(1, 10, 20)],
        point_history=[make_point_history_row(1, 10, 1, 5)],
    )
    deliver(
        points.start_vote_points,
        crash=True,
        point_history=[make_point_history_row(2, 10, 1, 6)],
    )
    upserted_dfs = [call.args[0] for call in mock_upsert.call_args_list]
    assert [count_plan_nodes(df, "Scan parquet") for df in upserted_dfs] == [2, 3, 3]
    assert not any("origin_row" in get_physical_plan(df) for df in upserted_dfs)


def test_duplicate_and_incomplete_rows_are_handled_consistently_across_batches(
    deliver, warehouse
):
    for vote_id in (1, 2):
        votes = [
            vote(vote_id, 10, None),
            vote(vote_id, 10, None),
            vote(vote_id, None, 20),
            vote(None, 10, 20),
        ]
        transactions = [
            *[make_point_history_row(1, 10, vote_id, 5)] * 2,
            make_point_history_row(2, 10, vote_id, 6, None),
            make_point_history_row(3, 20, vote_id, None),
        ]
        unmatched = [
            make_point_history_row(4, None, vote_id, 7),
            make_point_history_row(5, 10, None, 8),
        ]
        deliver(
            points.start_vote_points,
            vote_records=votes,
            point_history=transactions + unmatched,
        )
    deliver(points.start_vote_points, vote_records=[], point_history=[])
    actual = collect_sorted_tuples(
        points.live_vote_points_table(warehouse).read(),
        "id",
        "point_owner",
        "delta_points",
    )
    assert actual == [
        (1, 10, [6, 5, 5]),
        (1, 20, None),
        (2, 10, [6, 5, 5]),
        (2, 20, None),
    ]


@pytest.mark.parametrize("batches", [1, 2])
def test_transactions_are_not_double_counted_after_checkpoint_loss(
    spark, deliver, warehouse, tmp_path, batches
):
    landing_dir = tmp_path / "landing"
    write_rows(
        landing_dir / "point_history" / "early.parquet",
        "point_history",
        [make_point_history_row(1, 10, 1, 5)],
    )
    for _ in range(batches):
        deliver(
            points.start_vote_points,
            vote_records=[vote(1, 10, 20)],
            point_history=[make_point_history_row(2, 10, 1, 6)],
        )
    points.start_vote_points(
        CheckpointResettingLanding(spark, str(landing_dir), files_per_batch=1),
        warehouse,
    ).awaitTermination()
    assert collect_sorted_tuples(
        points.live_vote_points_table(warehouse).read(), "delta_points"
    ) == [([5, *[6] * batches],)]


def test_counters_accumulate_across_batches(deliver, warehouse):
    logs = [
        {"id": 1, "kind": "payment", "user_id": 20},
        {"id": 2, "kind": "withdrawal"},
    ]
    transactions = [
        make_point_history_row(1, 10, 1, -5),
        make_point_history_row(2, 30, 1, 0),
    ]
    deliver(
        activity.start_user_counters,
        point_history=transactions,
        vote_records=[vote(1, 10, None)],
        account_logs=logs,
    )
    deliver(
        activity.start_user_counters,
        crash=True,
        point_history=transactions,
        vote_records=[vote(2, 10, 10, LONG_AGO)],
    )
    counters = collect_sorted_tuples(activity.user_counters_table(warehouse).read())
    assert counters == [(10, 2, 0, 2, 1, 0, 0, 0, 0), (20, 0, 0, 0, 0, 0, 1, 0, 0)]


def test_hourly_votes_count_distinct_users_across_batches(deliver, warehouse):
    one_pm = datetime(2023, 5, 1, 13)
    deliver(
        activity.start_hourly_votes,
        vote_records=[vote(1, 10, None), vote(2, 10, 20, one_pm)],
    )
    late_rows = [
        vote(3, 10, 2**40, one_pm - timedelta(microseconds=1)),
        vote(4, -(2**40), 10),
    ]
    deliver(activity.start_hourly_votes, crash=True, vote_records=late_rows)
    assert collect_sorted_tuples(activity.hourly_votes(warehouse)) == [
        (NOON, 3, 2, 2),
        (one_pm, 1, 1, 1),
    ]


def test_category_rates_count_each_question_piece_once(spark, deliver, warehouse):
    labels_df = create_local_dataframe(
        spark, [(1, "topic")], "question_id bigint, category_nlp string"
    )
    start_query = partial(activity.start_category_rates, labels=labels_df)
    deliver(
        start_query,
        question_pieces=[{"id": 1, "question_id": 1}, {"id": 2, "is_voted": None}],
    )
    second_batch = [
        {"id": 3, "question_id": 1, "is_skipped": 1},
        {"id": 4, "question_id": 9},
    ]
    deliver(start_query, crash=True, question_pieces=second_batch)
    rates_df = activity.category_rates_table(warehouse).read().drop("ds")
    assert collect_sorted_tuples(rates_df) == [
        (None, 2, 1, 0, 0.5, 0),
        ("topic", 2, 2, 1, 1, 0.5),
    ]
