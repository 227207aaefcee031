"""User tables: complete daily profiles, profiles enriched with activity, and an analysis table that allows nulls."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from pollscope.defaults import RUN_DAY
from pollscope.functions.lists import json_length
from pollscope.functions.regions import province
from pollscope.operators.joins import join_dimension
from pollscope.operators.quality import filter_complete_rows
from pollscope.plans.activity import (
    ACTIVITY_SOURCES,
    COUNTERS,
    count_activity,
    with_counters,
)
from pollscope.plans.job import JobReport, run_job
from pollscope.sources import Exports, Warehouse

log = logging.getLogger(__name__)

ACCOUNT_SOURCES = ("app_users", "attendance", "class_groups", "schools")

_ACCOUNT_COLUMNS = (
    "user_id",
    "created_at",
    "gender",
    "point",
    "is_push_on",
    "ban_status",
    "report_count",
    "alarm_count",
)
_PENDING_COLUMNS = ("pending_chat", "pending_votes")
_CLASS_COLUMNS = (
    "grade",
    "class_num",
    "school_id",
    "address",
    "student_count",
    "school_type",
)
_LIST_SIZES = {
    "friend_count": "friend_id_list",
    "block_user_count": "block_user_id_list",
    "hide_user_id_count": "hide_user_id_list",
    "attendance_date_count": "attendance_date_list",
}


def _school_grade() -> Column:
    return concat("school_type", lit("_"), col("grade").cast("string")).alias(
        "school_grade"
    )


def build_accounts(exports: Exports) -> DataFrame:
    """Return all accounts, including staff, with list sizes and any available class and school attributes."""
    users, attendance, class_groups, schools = exports.tables(*ACCOUNT_SOURCES).values()
    # Compute list sizes before the joins to avoid shuffling the raw JSON strings.
    size_exprs = {
        size_col: json_length(list_col) for size_col, list_col in _LIST_SIZES.items()
    }
    attendance_counts = attendance.select(
        "user_id",
        size_exprs.pop("attendance_date_count").alias("attendance_date_count"),
    )
    accounts = users.withColumnRenamed("id", "user_id").withColumns(size_exprs)
    class_dim = class_groups.selectExpr(
        "id AS group_id", "grade", "class_num", "school_id"
    )
    school_dim = schools.selectExpr(
        "id AS school_id", "address", "student_count", "school_type"
    )
    with_class = join_dimension(
        accounts, class_dim, "group_id", spread_by="user_id", how="left"
    )
    with_attendance = with_class.join(attendance_counts, "user_id", "left").fillna(
        0, ["attendance_date_count"]
    )
    return join_dimension(
        with_attendance,
        school_dim,
        "school_id",
        spread_by="user_id",
        how="left",
        keys_like=with_class,
    )


def build_profile_candidates(exports: Exports) -> DataFrame:
    """Select the profile columns for accounts explicitly marked as neither staff nor superuser."""
    regular_users = build_accounts(exports).filter("is_superuser = 0 AND is_staff = 0")
    return regular_users.selectExpr(
        *_ACCOUNT_COLUMNS, *_PENDING_COLUMNS, "group_id", *_LIST_SIZES, *_CLASS_COLUMNS
    )


def build_user_profiles(exports: Exports) -> DataFrame:
    """Build one row per regular user with no missing values, including in the class and school columns."""
    return filter_complete_rows(build_profile_candidates(exports))


def build_total_users(exports: Exports, profiles: DataFrame | None = None) -> DataFrame:
    """Return the user profiles whose address maps to a province, with school grade and activity counters.

    Pass the published ``profiles`` to reuse them; otherwise they are derived from the exports.
    """
    profiles = build_user_profiles(exports) if profiles is None else profiles
    with_province = profiles.withColumn("province", province("address")).filter(
        "province IS NOT NULL"
    )
    return with_counters(
        with_province, count_activity(**exports.tables(*ACTIVITY_SOURCES))
    ).select(
        *_ACCOUNT_COLUMNS,
        *_PENDING_COLUMNS,
        *_LIST_SIZES,
        "student_count",
        _school_grade(),
        *COUNTERS,
        "province",
    )


def build_final_users(exports: Exports) -> DataFrame:
    """Build one row per account not flagged as staff that has a gender and a school. Other columns may be null."""
    eligible_users = build_accounts(exports).filter(
        "is_superuser IS DISTINCT FROM 1 AND is_staff IS DISTINCT FROM 1"
        " AND gender IS NOT NULL AND address IS NOT NULL AND student_count IS NOT NULL"
    )
    return with_counters(
        eligible_users, count_activity(**exports.tables(*ACTIVITY_SOURCES))
    ).select(
        *_ACCOUNT_COLUMNS,
        "friend_count",
        col("block_user_count").alias("block_user_id_count"),
        "hide_user_id_count",
        col("attendance_date_count").alias("attendance_count"),
        *_PENDING_COLUMNS,
        "address",
        "student_count",
        _school_grade(),
        *COUNTERS,
    )


def publish_user_profiles(
    exports: Exports, warehouse: Warehouse, run_day: date
) -> JobReport:
    """Run the daily job that overwrites the ``user_profiles`` table."""
    return run_job(
        warehouse,
        "user_profiles",
        build_user_profiles(exports),
        exports.tables(*ACCOUNT_SOURCES),
        run_day,
    )


def publish_total_users(
    exports: Exports, warehouse: Warehouse, run_day: date
) -> JobReport:
    """Run the daily job that rebuilds the ``total_users`` table from the published ``user_profiles``."""
    profiles = warehouse.read("user_profiles", covering=run_day)
    inputs = {"user_profiles": profiles} | exports.tables(*ACTIVITY_SOURCES)
    return run_job(
        warehouse, "total_users", build_total_users(exports, profiles), inputs, run_day
    )


def user_profiles(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Publish the user table with list sizes, class and school, excluding staff and incomplete accounts."""
    return publish_user_profiles(
        Exports(spark, source_dir), Warehouse(spark, target), run_day
    ).rows


def total_users(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Publish the user table enriched with activity counters, school grade and province.

    The user profiles are published first unless the target already has them for the run day.
    """
    exports = Exports(spark, source_dir)
    warehouse = Warehouse(spark, target)
    if not warehouse.is_published("user_profiles", run_day):
        publish_user_profiles(exports, warehouse, run_day)
    return publish_total_users(exports, warehouse, run_day).rows


def final_users(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Export the user analysis table, which keeps accounts with nulls in optional columns."""
    exports = Exports(spark, source_dir)
    inputs = exports.tables(*ACCOUNT_SOURCES, *ACTIVITY_SOURCES)
    report = run_job(
        Warehouse(spark, target), "final_users", build_final_users(exports), inputs
    )
    log.info(
        "final_users: %d accounts before the filter, %d after",
        report.rows_read["app_users"],
        report.rows_written,
    )
    return report.rows
