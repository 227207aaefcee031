"""The eight per-user activity counters, shared by the batch and streaming pipelines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pollscope.operators.joins import union_all

ACTIVITY_SOURCES = ("point_history", "vote_records", "account_logs")

LOG_KIND_COUNTERS = {
    "receipt": "event_cnt",
    "payment": "buy_cnt",
    "failed_payment": "buyfail_cnt",
    "report": "friendreport_cnt",
}
COUNTERS = (
    "pointuse_cnt",
    "pointget_cnt",
    "vote_cnt",
    "chosen_cnt",
    *LOG_KIND_COUNTERS.values(),
)


def count_activity(
    point_history: DataFrame, vote_records: DataFrame, account_logs: DataFrame
) -> DataFrame:
    """Return one row of counters per user with any activity. Input rows are not deduplicated.

    The three logs are unioned and aggregated together, so each task shuffles only one row per user.
    """
    point_counter_expr = "CASE WHEN delta_point < 0 THEN 'pointuse_cnt' WHEN delta_point > 0 THEN 'pointget_cnt' END"
    log_counter_cases = " ".join(
        f"WHEN '{kind}' THEN '{name}'" for kind, name in LOG_KIND_COUNTERS.items()
    )
    vote_stack_expr = "stack(2, user_id, 'vote_cnt', chosen_user_id, 'chosen_cnt')"
    actions = union_all(
        [
            point_history.selectExpr("user_id", f"{point_counter_expr} AS counter"),
            vote_records.selectExpr(f"{vote_stack_expr} AS (user_id, counter)"),
            account_logs.selectExpr(
                "user_id", f"CASE kind {log_counter_cases} END AS counter"
            ),
        ]
    )
    return (
        actions.filter("user_id IS NOT NULL AND counter IS NOT NULL")
        .groupBy("user_id")
        .agg(*[expr(f"count_if(counter = '{name}') AS {name}") for name in COUNTERS])
    )


def with_counters(users: DataFrame, counters: DataFrame) -> DataFrame:
    """Left join the counters to ``users``, defaulting to 0 for users with no activity."""
    return users.join(counters, "user_id", "left").fillna(0, list(COUNTERS))
