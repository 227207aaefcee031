"""Impressions: question sets exploded into one row per question shown to a user."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer

from pollscope.defaults import RUN_DAY
from pollscope.functions.lists import parse_id_array
from pollscope.operators.joins import join_large, join_dimension
from pollscope.operators.quality import filter_complete_rows
from pollscope.plans.job import JobReport, run_job
from pollscope.sources import Exports, Warehouse

IMPRESSION_SOURCES = ("question_sets", "question_pieces", "questions")


def explode_set_entries(question_sets: DataFrame) -> DataFrame:
    """Explode each set's piece ID list, keeping duplicates. An empty set yields one row with a null piece ID."""
    return question_sets.select(
        col("id").alias("id_set"),
        explode_outer(parse_id_array("question_piece_id_list")).alias(
            "question_piece_id"
        ),
        "opening_time",
        "status",
        col("created_at").alias("created_at_set"),
        "user_id",
    )


def select_piece_outcomes(question_pieces: DataFrame) -> DataFrame:
    """Select the question piece columns, renamed to match the impressions schema."""
    return question_pieces.selectExpr(
        "id AS question_piece_id",
        "is_voted",
        "is_skipped",
        "created_at AS created_at_piece",
        "question_id",
    )


def select_question_texts(questions: DataFrame) -> DataFrame:
    """Select ``question_id`` and ``question_text`` for all questions."""
    return questions.selectExpr("id AS question_id", "question_text")


def join_pieces(entries: DataFrame, question_pieces: DataFrame) -> DataFrame:
    """Inner join set entries to their piece outcomes and drop rows with missing values.

    Both sides of the join are plain shuffles, so AQE can split skewed partitions when a piece appears in many sets.
    """
    outcomes = select_piece_outcomes(question_pieces)
    columns = [*entries.columns, *outcomes.drop("question_piece_id").columns]
    return filter_complete_rows(
        join_large(entries, outcomes, "question_piece_id").select(*columns)
    )


def build_showings(exports: Exports) -> DataFrame:
    """Build impressions without the question text join, for plans that aggregate by question first."""
    question_sets, question_pieces, _ = exports.tables(*IMPRESSION_SOURCES).values()
    return join_pieces(explode_set_entries(question_sets), question_pieces)


def build_impressions(exports: Exports) -> DataFrame:
    """Build one row per set entry with a matching piece and question, dropping rows with missing values."""
    showings = build_showings(exports)
    texts = filter_complete_rows(select_question_texts(exports["questions"]))
    joined = join_dimension(
        showings,
        texts,
        "question_id",
        spread_by="id_set",
        keys_like=exports["question_pieces"],
    )
    return joined.select(*showings.columns, "question_text")


def publish_impressions(
    exports: Exports, warehouse: Warehouse, run_day: date
) -> JobReport:
    """Run the daily job that overwrites the ``question_impressions`` table."""
    inputs = exports.tables(*IMPRESSION_SOURCES)
    return run_job(
        warehouse, "question_impressions", build_impressions(exports), inputs, run_day
    )


def question_impressions(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Publish one row per question shown, with its outcome and text."""
    return publish_impressions(
        Exports(spark, source_dir), Warehouse(spark, target), run_day
    ).rows
