"""Data quality checks to run on the exports and derived tables before relying on downstream results."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, greatest, lit

from pollscope.functions import alias_columns
from pollscope.functions.lists import parse_id_array
from pollscope.operators.joins import join_large, join_dimension, union_all
from pollscope.operators.quality import count_duplicates, count_nulls, incomplete_rows
from pollscope.operators.ranking import repeat_rows, with_running_total
from pollscope.operators.summaries import describe_frequencies, count_frequencies
from pollscope.plans.impressions import (
    IMPRESSION_SOURCES,
    select_piece_outcomes,
    question_impressions,
    explode_set_entries,
)
from pollscope.plans.promotions import promo_receipts
from pollscope.plans.users import (
    build_profile_candidates,
    final_users,
    total_users,
    user_profiles,
)
from pollscope.session import run_concurrently
from pollscope.sources import Exports, Warehouse
from pollscope.sources.schemas import EXPORT_COLUMNS

# Analysis base tables mapped to the jobs that build them. The second group depends on the first.
_ANALYSIS_TABLES = (
    {
        "user_profiles": user_profiles,
        "final_users": final_users,
        "promo_receipts": promo_receipts,
        "question_impressions": question_impressions,
    },
    {"total_users": total_users},
)
_DROP_REASONS = ("no_list", "no_piece", "no_question", "null_value")
_ENTRY_OUTCOME = """
    CASE WHEN question_piece_id IS NULL THEN 'no_list'
         WHEN created_at_piece IS NULL THEN 'no_piece'
         WHEN has_text IS NULL THEN 'no_question'
         WHEN opening_time IS NULL OR status IS NULL OR is_voted IS NULL OR is_skipped IS NULL OR NOT has_text
              THEN 'null_value'
         ELSE 'kept'
    END"""


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the nulls in every column of every source table."""
    tables = Exports(spark, source_dir).tables(*EXPORT_COLUMNS)
    return union_all(
        count_nulls(df).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in tables.items()
    )


def derived_table_profile(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Count the rows, duplicates and nulls in the analysis tables, and summarise their numeric columns.

    Reads the latest published version of each table. Tables missing from the target are built first.
    """
    warehouse = Warehouse(spark, target)
    for jobs in _ANALYSIS_TABLES:
        pending_jobs = [
            job
            for name, job in jobs.items()
            if not warehouse.table(name).live_versions()
        ]
        run_concurrently(
            spark, lambda job: job(spark, source_dir, warehouse.root), pending_jobs
        )

    null_profiles, frequencies = [], []
    for name in chain(*_ANALYSIS_TABLES):
        df, label = warehouse.read(name), lit(name).alias("table_name")
        duplicate_count = (
            col("row_count") - df.distinct().selectExpr("count(*)").scalar()
        ).alias("duplicate_rows")
        null_profiles.append(
            count_nulls(df).select(
                label, "column_name", "row_count", duplicate_count, "null_count"
            )
        )
        numeric_cols = [
            column for column, dtype in df.dtypes if dtype in ("int", "bigint")
        ]
        frequencies.append(count_frequencies(df, numeric_cols).select(label, "*"))
    summaries = describe_frequencies(union_all(frequencies), by=["table_name"]).drop(
        "n"
    )
    return union_all(null_profiles).join(
        summaries, ["table_name", "column_name"], "left"
    )


def duplicate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate rows and keys in the logs and exploded question sets, since they inflate downstream counts."""
    tables = Exports(spark, source_dir).tables(
        "point_history", "account_logs", "vote_records", "question_sets"
    )
    listed_pieces = explode_set_entries(tables["question_sets"]).filter(
        "question_piece_id IS NOT NULL"
    )
    keyed_sources = {
        "point_history": (tables["point_history"], "id"),
        "account_logs": (tables["account_logs"], "id"),
        "vote_records": (tables["vote_records"], "question_piece_id"),
        "listed_pieces": (
            listed_pieces.select("id_set", "question_piece_id"),
            "question_piece_id",
        ),
    }
    return union_all(
        count_duplicates(df, key).selectExpr(f"'{name}' AS source", "*")
        for name, (df, key) in keyed_sources.items()
    )


def profile_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the regular accounts dropped by the profile job, grouped by their combination of null columns."""
    dropped = incomplete_rows(build_profile_candidates(Exports(spark, source_dir)))
    null_checks = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in dropped.columns
    )
    return dropped.groupBy(
        *alias_columns(missing_columns=f"concat_ws(', ', {null_checks})")
    ).agg(*alias_columns(user_count="count(*)"))


def build_dropped_entries(exports: Exports) -> DataFrame:
    """Return the set entries that produce no impression, with the first matching drop reason as ``outcome``."""
    sets, pieces, questions = exports.tables(*IMPRESSION_SOURCES).values()
    # Empty sets use their own id as the join key to avoid skew from null keys. Any resulting match is ignored.
    entries = explode_set_entries(sets).withColumn(
        "piece", coalesce("question_piece_id", "id_set")
    )
    joined = join_dimension(
        join_large(
            entries,
            select_piece_outcomes(pieces).withColumnRenamed(
                "question_piece_id", "piece"
            ),
            "piece",
            "left",
        ),
        questions.selectExpr(
            "id AS question_id", "question_text IS NOT NULL AS has_text"
        ),
        "question_id",
        spread_by="id_set",
        how="left",
        keys_like=pieces,
    )
    outcomes = joined.selectExpr(
        "id_set", "question_piece_id", f"{_ENTRY_OUTCOME} AS outcome"
    )
    return outcomes.filter("outcome != 'kept'")


def impression_losses(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Count the set entries dropped by the impression job, by set status and drop reason.

    The dropped entries are published as ``dropped_entries``; all other entries are counted as ``kept``.
    """
    exports = Exports(spark, source_dir)
    dropped = Warehouse(spark, target).publish(
        "dropped_entries", build_dropped_entries(exports)
    )
    drop_counts = dropped.groupBy("id_set").agg(
        *alias_columns(
            **{reason: f"count_if(outcome = '{reason}')" for reason in _DROP_REASONS}
        )
    )
    entry_count = greatest(array_size(parse_id_array("question_piece_id_list")), lit(1))
    return (
        exports["question_sets"]
        .select("status", *alias_columns(id_set="id", listed=entry_count))
        .join(drop_counts, "id_set", "left")
        .fillna(0, list(_DROP_REASONS))
        .selectExpr(
            "status", *_DROP_REASONS, f"listed - {' - '.join(_DROP_REASONS)} AS kept"
        )
        .unpivot("status", None, "outcome", "in_set")
        .filter("in_set > 0")
        .groupBy("status", "outcome")
        .agg(*alias_columns(entries="sum(in_set)", set_count="count(*)"))
    )


def repeated_withdrawal_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every withdrawal after the first at each timestamp, distinguishing bulk inserts from duplicate rows."""
    withdrawals = Exports(spark, source_dir).log("withdrawal")
    deduplicated = withdrawals.groupBy("created_at", "id", "reason").agg(
        *alias_columns(copies="count(*)")
    )
    timestamp_collisions = with_running_total(
        deduplicated, ["created_at"], "id", "copies"
    ).filter("total > 1")
    return (
        repeat_rows(timestamp_collisions, "copies")
        .selectExpr(
            "created_at",
            "before + copy AS occurrence",
            "id",
            "reason",
            "lowest AS first_id",
            "copy > 1 AS is_copy",
        )
        .filter("occurrence > 1")
    )
