"""Tests that reports given a target read its published tables instead of the exports and return the same rows."""

import pytest

from pollscope.queries import all_queries
from pollscope.session import run_concurrently
from pollscope.statements import get_statement
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
REPORT_BY_TABLE = {
    "total_users": "friend_quartile_means",
    "final_users": "user_box_stats",
    "question_impressions": "hourly_votes_skips",
    "promo_receipts": "promo_participation",
    "question_metrics_total": "category_top_questions",
    "vote_points_all": "point_user_shares",
}


@pytest.fixture(scope="module")
def target(spark, tiny_dir, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("published"))
    run_concurrently(
        spark,
        lambda table: QUERIES[table](spark, tiny_dir, target_dir),
        REPORT_BY_TABLE,
    )
    return target_dir


@pytest.mark.parametrize(
    "report",
    ["question_answer_rates", "top_questions_by_points", "behaviour_correlations"],
)
def test_report_from_published_tables_and_exports_matches_sql(
    spark, tiny_dir, target, report
):
    assert_same_rows(
        QUERIES[report](spark, tiny_dir, target),
        run_sql(get_statement(report), tiny_dir),
    )
