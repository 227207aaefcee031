"""Reports on user demographics and the distribution of point balances and activity."""

from pyspark.sql import DataFrame, SparkSession

from pollscope.operators.joins import union_all
from pollscope.operators.summaries import (
    box_stats,
    describe,
    build_histograms,
    value_shares,
)
from pollscope.plans.activity import COUNTERS
from pollscope.plans.inputs import Inputs
from pollscope.plans.users import build_accounts
from pollscope.sources import Exports

PROFILE_ATTRIBUTES = (
    "gender",
    "is_push_on",
    "is_superuser",
    "is_staff",
    "ban_status",
    "grade",
    "school_type",
)
NUMERIC_USER_COLUMNS = (
    "point",
    "is_push_on",
    "report_count",
    "alarm_count",
    "pending_chat",
    "pending_votes",
    "friend_count",
    "block_user_count",
    "hide_user_id_count",
    "attendance_date_count",
    "student_count",
    *COUNTERS,
)
ACTIVITY_COLUMNS = (
    "attendance_count",
    "pending_chat",
    "friend_count",
    "vote_cnt",
    "buy_cnt",
    "chosen_cnt",
    "pointuse_cnt",
)
ACCOUNT_BINS = {"point": 50, "report_count": 20}
ACTIVITY_BINS = dict.fromkeys(ACTIVITY_COLUMNS, 30)


def profile_distributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down all accounts by gender, push setting, staff flags, ban status, grade and school type."""
    shares = value_shares(
        build_accounts(Exports(spark, source_dir)), PROFILE_ATTRIBUTES
    )
    return shares.toDF("attribute", "value", "user_count", "share")


def user_summary_stats(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Summarise the numeric columns of ``total_users`` to help detect invalid values and long tails."""
    return describe(
        Inputs(spark, source_dir, target).total_users(), NUMERIC_USER_COLUMNS
    )


def user_histograms(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build histograms of balances and report counts for all accounts, and of activity counters in ``final_users``."""
    inputs = Inputs(spark, source_dir, target)
    values = union_all(
        [
            inputs.final_users().select(*ACTIVITY_BINS),
            inputs["app_users"].select(*ACCOUNT_BINS),
        ]
    )
    return build_histograms(values, ACCOUNT_BINS | ACTIVITY_BINS).withColumnRenamed(
        "frequency", "user_count"
    )


def user_box_stats(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Compute box plot statistics and outlier counts for the activity counters in ``final_users``."""
    return box_stats(Inputs(spark, source_dir, target).final_users(), ACTIVITY_COLUMNS)
