"""Tests for retries, failure recovery and reruns of the daily and incremental jobs."""

import os
from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import udf

from pollscope.cli import main
from pollscope.plans import daily, incremental
from pollscope.plans.question_metrics import (
    publish_daily_metrics,
    publish_metric_inputs,
)
from pollscope.plans.vote_points import build_daily_vote_points
from pollscope.queries import all_queries
from pollscope.reports.questions import day_report
from pollscope.sources import Exports, SchemaError, Warehouse
from pollscope.sources.tables import MissingTableError, Table
from tests.support import (
    NOON,
    make_point_history_row,
    collect_sorted_tuples,
    vote,
    write_rows,
)

DAYS = [date(2023, 5, day) for day in range(1, 5)]
DAY = timedelta(days=1)


def test_rerun_after_failure_builds_only_missing_tables(spark, tiny_dir, warehouse):
    exports = Exports(spark, tiny_dir)
    failing_job = Mock(side_effect=OSError("storage is down"))
    stages = [
        daily.BASE_TABLES | {"vote_points_daily": failing_job},
        daily.DERIVED_TABLES,
    ]
    with pytest.raises(OSError):
        daily.run_daily_jobs(exports, warehouse, DAYS[0], stages, retry_delay=0)
    assert failing_job.call_count == 1 + daily.RETRIES

    reports = daily.run_daily_jobs(exports, warehouse, DAYS[0])
    assert [report.table for report in reports] == [
        "vote_points_daily",
        "total_users",
        "question_metrics_daily",
    ]
    assert reports[0].rows_read == {
        name: exports[name].count() for name in ("vote_records", "point_history")
    }
    assert reports[0].rows_written == warehouse.read("vote_points_daily").count() > 0

    assert (
        daily.run_daily_jobs(
            exports, Warehouse(spark, warehouse.root, "resumed"), DAYS[0]
        )
        == []
    )
    assert spark.table("resumed.vote_points_daily").count() == reports[0].rows_written

    with pytest.raises(MissingTableError):
        daily.run_daily_jobs(
            exports, warehouse, DAYS[1], [daily.DERIVED_TABLES], retry_delay=0
        )


def test_retries_only_transient_failures(spark, tiny_dir, warehouse):
    flaky_job = Mock(side_effect=[OSError(), OSError(), "report"])
    non_retryable_job = Mock(side_effect=SchemaError())
    exports = Exports(spark, tiny_dir)
    assert daily.run_daily_jobs(
        exports, warehouse, DAYS[0], [{"flaky": flaky_job}], retry_delay=0
    ) == ["report"]
    with pytest.raises(SchemaError):
        daily.run_daily_jobs(
            exports,
            warehouse,
            DAYS[0],
            [{"hopeless": non_retryable_job}],
            retry_delay=0,
        )
    assert non_retryable_job.call_count == 1


def test_each_incremental_merge_matches_full_rebuild(spark, exports_of, warehouse):
    source_dir = exports_of(
        vote_records=[vote(1, 10, 20), vote(2, 10, 20, NOON + DAY), vote(3, 10, 10)],
        point_history=[
            make_point_history_row(1, 10, 1, 5),
            make_point_history_row(2, 20, 1, 6),
            make_point_history_row(3, 20, 1, None, NOON + 2 * DAY),
            make_point_history_row(4, 10, 2, 7),
            make_point_history_row(5, 10, 3, -8, NOON + DAY),
        ],
    )
    exports = Exports(spark, source_dir)
    table = incremental.merged_vote_points_table(warehouse)
    columns = ("id", "join_case", "point_owner", "ds", "delta_points")
    for run_day in (DAYS[0], DAYS[1], DAYS[1], DAYS[3]):
        incremental.merge_vote_points(exports, warehouse, run_day)
        assert collect_sorted_tuples(table.read(), *columns) == collect_sorted_tuples(
            build_daily_vote_points(exports, run_day), *columns
        )
    assert [
        day.day
        for *_, day in collect_sorted_tuples(
            table.read(), "id", "join_case", "merged_on"
        )
    ] == [4, 1, 2, 2, 2]
    assert [
        spark.read.parquet(version.path).count() for version in table.live_versions()
    ] == [2, 3, 1]


def test_merge_ingests_late_transaction_from_rewritten_exports(
    spark, exports_of, warehouse
):
    votes = [vote(1, 10, 20), vote(2, 10, 20)]
    transactions = [
        make_point_history_row(2, 10, 1, 5),
        *[make_point_history_row(3, 20, 2, 7)] * 2,
    ]
    original_exports = Exports(
        spark, exports_of(vote_records=votes, point_history=transactions)
    )
    incremental.merge_vote_points(original_exports, warehouse, DAYS[1])
    rewritten_exports = Exports(
        spark,
        exports_of(
            vote_records=votes,
            point_history=[*transactions, make_point_history_row(1, 10, 1, -3)],
        ),
    )
    incremental.merge_vote_points(rewritten_exports, warehouse, DAYS[0] + 45 * DAY)
    actual = collect_sorted_tuples(
        incremental.merged_vote_points_table(warehouse).read(),
        "id",
        "delta_points",
        "merged_on",
    )
    assert actual == [(1, [-3, 5], DAYS[1]), (2, [7, 7], DAYS[1])]


def corrupt_parquet_data(path):
    """Corrupt a Parquet file's data pages but leave its footer intact, so that reading any row fails."""
    content = path.read_bytes()
    file_stat = path.stat()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def test_merge_skips_unaffected_history_and_recovers_from_interruption(
    spark, tmp_path, warehouse, monkeypatch
):
    source_dir = tmp_path / "daily exports"

    def write_batch(batch_name, votes, transactions):
        for table, rows in {
            "vote_records": votes,
            "point_history": transactions,
        }.items():
            write_rows(
                source_dir / f"{table}.parquet" / f"{batch_name}.parquet", table, rows
            )
        return Exports(spark, str(source_dir))

    incremental.merge_vote_points(
        write_batch("old", [vote(1, 10, 20)], [make_point_history_row(1, 10, 1, 5)]),
        warehouse,
        DAYS[0],
    )
    unaffected_files = [
        *(tmp_path / "warehouse" / "vote_points_merged_journal").glob("*/*.parquet")
    ]
    incremental.merge_vote_points(
        write_batch(
            "new", [vote(900, 10, 20)], [make_point_history_row(2, 10, 900, 6)]
        ),
        warehouse,
        DAYS[1],
    )
    for path in [*unaffected_files, *source_dir.glob("*/*.parquet")]:
        corrupt_parquet_data(path)

    exports = write_batch(
        "late",
        [],
        [
            make_point_history_row(2, 10, 900, 6),
            make_point_history_row(3, 10, 900, -1, NOON - 45 * DAY),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            Table,
            "publish",
            Mock(side_effect=OSError("stopped before the run was recorded")),
        )
        incremental.merge_vote_points(exports, warehouse, DAYS[2])
    incremental.merge_vote_points(exports, warehouse, DAYS[2])
    actual = collect_sorted_tuples(
        incremental.merged_vote_points_table(warehouse).read(), "id", "delta_points"
    )
    assert unaffected_files and actual == [(1, [5]), (900, [-1, 6, 6])]


def test_merge_reads_each_new_row_once(spark, exports_of, warehouse, monkeypatch):
    source_dir = exports_of(
        vote_records=[vote(1, 10, 20)],
        point_history=[
            make_point_history_row(1, 10, 1, 5),
            make_point_history_row(2, 20, 1, 6),
        ],
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_logs_up_to = incremental.logs_up_to

    @udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    def instrumented_logs_up_to(*args):
        return [log_df.filter(count_row("id")) for log_df in original_logs_up_to(*args)]

    monkeypatch.setattr(incremental, "logs_up_to", instrumented_logs_up_to)
    incremental.merge_vote_points(Exports(spark, source_dir), warehouse, DAYS[0])
    assert rows_read.value == 3


def test_file_with_nulls_and_duplicates_is_read_until_last_day_is_merged(
    spark, exports_of, warehouse, tmp_path
):
    votes = [
        vote(1, 10, None),
        vote(1, 10, None),
        vote(2, 10, 20, None),
        vote(None, 10, 20),
    ]
    transactions = [
        make_point_history_row(1, 10, 1, 5),
        make_point_history_row(2, 10, 1, 6, None),
        *[make_point_history_row(3, 10, 1, 7, NOON + 2 * DAY)] * 2,
    ]
    unmatched = [
        make_point_history_row(4, 10, 2, 8),
        make_point_history_row(5, None, 1, 9),
        make_point_history_row(6, 10, None, 9),
    ]
    exports = Exports(
        spark, exports_of(vote_records=votes, point_history=transactions + unmatched)
    )
    table = incremental.merged_vote_points_table(warehouse)
    for run_day, expected_deltas in zip(DAYS[:3], ([5], [5], [5, 7, 7]), strict=True):
        incremental.merge_vote_points(exports, warehouse, run_day)
        assert collect_sorted_tuples(table.read(), "id", "delta_points") == [
            (1, expected_deltas)
        ]

    for name in ("vote_records", "point_history"):
        corrupt_parquet_data(tmp_path / "exports" / f"{name}.parquet")
    incremental.merge_vote_points(exports, warehouse, DAYS[3])
    assert collect_sorted_tuples(table.read(), "id", "delta_points", "merged_on") == [
        (1, [5, 7, 7], DAYS[2])
    ]


def test_tables_from_different_run_day_are_not_reused(spark, exports_of, warehouse):
    source_dir = exports_of(
        questions=[{"id": 1, "question_text": "text"}],
        question_sets=[{"id": 1, "user_id": 10, "question_piece_id_list": "[0, 1]"}],
        question_pieces=[
            {"id": n, "question_id": 1, "created_at": NOON + n * DAY} for n in (0, 1)
        ],
    )
    for day in DAYS[:2]:
        assert collect_sorted_tuples(
            day_report(spark, source_dir, warehouse.root, report_day=day, run_day=day),
            "ds",
        ) == [(day,)]
    publish_metric_inputs(Exports(spark, source_dir), warehouse, DAYS[3])
    with pytest.raises(
        MissingTableError, match="needed for 2023-05-01, but its run day is 2023-05-04"
    ):
        publish_daily_metrics(Exports(spark, source_dir), warehouse, DAYS[0])


def test_backfill_applies_late_points_only_to_requested_days(
    spark, exports_of, warehouse
):
    source_dir = exports_of(
        questions=[{"id": 1, "question_text": "text"}],
        question_sets=[{"id": 1, "user_id": 10, "question_piece_id_list": "[0, 1]"}],
        question_pieces=[
            {"id": n, "question_id": 1, "created_at": NOON + n * DAY} for n in (0, 1)
        ],
        vote_records=[
            vote(n, 10, 20, question_id=1, question_piece_id=n) for n in (0, 1)
        ],
        point_history=[
            make_point_history_row(n, 20, n, -50, NOON + 3 * DAY) for n in (0, 1)
        ],
    )
    for _ in range(2):
        metrics_df = incremental.question_metrics_backfill(
            spark, source_dir, warehouse.root, DAYS[0], DAYS[0], DAYS[3], DAYS[1]
        )
        assert collect_sorted_tuples(metrics_df, "ds", "as_of", "point_used_total") == [
            (DAYS[0], DAYS[3], -50),
            (DAYS[1], DAYS[1], 0),
        ]


def test_cli_lists_and_runs_queries_and_jobs(spark, tiny_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(["query", "daily_signups", "--source", tiny_dir])
    printed_days = [
        line.split("|")[1]
        for line in capsys.readouterr().out.splitlines()
        if "| 20" in line
    ]
    assert len(printed_days) > 10 and printed_days == sorted(printed_days)
    query_args = ["query", "top_buyers_and_claimers", "--source", tiny_dir]
    main([*query_args, "--set", "size=2", "--output", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 4
    with pytest.raises(SystemExit, match="no parameter colour"):
        main([*query_args, "--set", "colour=red"])
    main(
        [
            "merge",
            "--source",
            tiny_dir,
            "--target",
            str(tmp_path),
            "--run-day",
            "2023-05-01",
        ]
    )
    assert (
        tmp_path / "vote_points_merged" / "2023-05-01.v000001" / "_SUCCESS"
    ).exists()
    main(["stage", "--source", tiny_dir, "--target", str(tmp_path / "staging")])
    assert len(spark.catalog.listTables("staging")) == 12
