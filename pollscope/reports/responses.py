"""Reports on responses to votes. A vote counts once per user (voter or chosen user) whose point balance it changed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc_nulls_last, struct

from pollscope.functions import alias_columns
from pollscope.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, micros_between
from pollscope.operators.ranking import with_global_row_number
from pollscope.operators.summaries import (
    describe_frequencies,
    count_frequencies,
    pad_frequencies,
    value_shares,
)
from pollscope.plans.inputs import Inputs
from pollscope.session import materialize


def response_time(micros_per_unit: int = MICROS_PER_HOUR) -> Column:
    """Return the time from a vote to the chosen user's last response (in hours by default), or null if unanswered."""
    return micros_between("created_at", "answer_updated_at") / micros_per_unit


def vote_status_shares(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the distribution of votes by status, read flag and answer status (overall and among read votes)."""
    votes = (
        Inputs(spark, source_dir, target)
        .vote_points()
        .selectExpr(
            "status",
            "has_read",
            "answer_status",
            "if(has_read = 1, answer_status, NULL) AS answer_status_when_read",
        )
    )
    return value_shares(votes, votes.columns).selectExpr(
        "column_name AS attribute",
        "value",
        "frequency AS row_count",
        "100 * share AS percentage",
    )


def response_time_stats(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Return one row of summary statistics for chosen users' response times, in hours."""
    votes = Inputs(spark, source_dir, target).vote_points()
    with_delay = votes.withColumn(
        "delay", micros_between("created_at", "answer_updated_at")
    )
    # Reuse one frequency table for both the distinct counts and the delay distribution.
    frequencies = materialize(
        count_frequencies(
            with_delay, ["user_id", "chosen_user_id", "question_id", "delay"]
        )
    )
    count_aggs = alias_columns(
        row_count="coalesce(sum(frequency) FILTER (WHERE column_name = 'user_id'), 0)",
        voter_count="count(value) FILTER (WHERE column_name = 'user_id')",
        chosen_count="count(value) FILTER (WHERE column_name = 'chosen_user_id')",
        question_count="count(value) FILTER (WHERE column_name = 'question_id')",
    )
    delay_hours = frequencies.filter("column_name = 'delay'").withColumn(
        "value", col("value") / MICROS_PER_HOUR
    )
    return (
        describe_frequencies(pad_frequencies(delay_hours, ["delay"]))
        .withColumn("counts", frequencies.agg(struct(*count_aggs)).scalar())
        .selectExpr(
            "counts.*",
            "n",
            "counts.row_count - n AS missing_count",
            "mean",
            "std",
            "min",
            "p25",
            "p50",
            "p75",
            "max",
        )
    )


def response_time_ranking(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rank all rows by descending response time, with unanswered votes last, to inspect both extremes."""
    votes = Inputs(spark, source_dir, target).vote_points()
    response_times = votes.select(
        "id", "point_owner", response_time().alias("response_time_hr")
    )
    order = [desc_nulls_last("response_time_hr"), "id", "point_owner"]
    return with_global_row_number(response_times, order).select(
        "position", *response_times.columns
    )


def build_engagement(inputs: Inputs) -> DataFrame:
    """Aggregate ``questions_sent``, ``read_rate`` and ``avg_response_time`` (in seconds) per voter."""
    aggs = alias_columns(
        questions_sent="count(*)",
        read_rate="avg(has_read)",
        avg_response_time=avg(response_time(MICROS_PER_SECOND)),
    )
    return inputs.vote_points().groupBy("user_id").agg(*aggs)


def engagement_stats(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Return each voter's number of votes sent, read rate and mean response time in seconds."""
    return build_engagement(Inputs(spark, source_dir, target))
