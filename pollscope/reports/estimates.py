"""Approximate metrics from bounded-size sketches, avoiding the full shuffle that exact values would require."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    hll_sketch_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from pollscope.functions import alias_columns
from pollscope.functions.times import to_day, format_month, month_start
from pollscope.reports.responses import response_time
from pollscope.sources import Exports, Warehouse

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8 %.
_HLL_LOG_SIZE = 14

RESPONSE_PERCENTS = (25, 50, 75, 99)
# The rank error of an approximate quantile is at most n / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# Counters per potentially frequent item. Keeps the count error below a fifth of the threshold.
_COUNTERS_PER_FREQUENT_ITEM = 20
_MERGE_GROUPS = 256


def build_daily_sketches(vote_records: DataFrame) -> DataFrame:
    """Compute the vote count and HyperLogLog sketches of voters and chosen users per day (``ds``)."""
    return vote_records.groupBy(to_day("created_at").alias("ds")).agg(
        *alias_columns(
            vote_count="count(*)",
            voters=hll_sketch_agg("user_id", _HLL_LOG_SIZE),
            chosen=hll_sketch_agg("chosen_user_id", _HLL_LOG_SIZE),
        )
    )


def participants_by_month(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into vote, voter and chosen-user counts per month and overall (period ``all``)."""
    estimates = alias_columns(
        vote_count="sum(vote_count)",
        voter_count="hll_sketch_estimate(hll_union_agg(voters))",
        chosen_count="hll_sketch_estimate(hll_union_agg(chosen))",
    )
    periods = daily_sketches.withColumn(
        "period", explode(array(format_month("ds"), lit("all")))
    )
    return periods.groupBy("period").agg(*estimates)


def approx_participants(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct voters and chosen users per month and overall.

    The daily sketches are published as ``participant_sketches`` and can be merged for any other period.
    """
    sketches = build_daily_sketches(Exports(spark, source_dir)["vote_records"])
    return participants_by_month(
        Warehouse(spark, target).publish("participant_sketches", sketches)
    )


def approx_response_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of response times per month, in hours."""
    answered = Exports(spark, source_dir)["vote_records"].filter(
        "answer_updated_at IS NOT NULL"
    )
    probabilities = [percent / 100 for percent in RESPONSE_PERCENTS]
    monthly_quantiles = answered.groupBy(month_start("created_at").alias("month")).agg(
        *alias_columns(
            n="count(*)",
            hours=percentile_approx(response_time(), probabilities, _QUANTILE_ACCURACY),
        )
    )
    percentile_entries = explode(map_from_arrays(lit(list(RESPONSE_PERCENTS)), "hours"))
    return monthly_quantiles.select(
        "month", "n", percentile_entries.alias("percent", "response_time_hr")
    ).select(
        format_month("month").alias("year_month"), "percent", "n", "response_time_hr"
    )


def approx_frequent_choices(
    spark: SparkSession, source_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the chosen users and questions that receive at least ``min_share`` of all votes, with estimated counts.

    Each task builds a fixed-size frequent-items sketch, and the sketches are merged in two stages. The sketch never
    underestimates, so there are no false negatives, but items slightly below the threshold may be included.
    """
    max_items_tracked = math.ceil(_COUNTERS_PER_FREQUENT_ITEM / min_share)
    choices = (
        Exports(spark, source_dir)["vote_records"]
        .selectExpr(
            "stack(2, 'chosen_user', chosen_user_id, 'question', question_id) AS (dimension, item_id)"
        )
        .filter("item_id IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
    )
    return (
        choices.groupBy("dimension", "merge_group")
        .agg(
            *alias_columns(
                total="count(*)",
                sketch=f"approx_top_k_accumulate(item_id, {max_items_tracked})",
            )
        )
        .groupBy("dimension")
        .agg(
            *alias_columns(
                total="sum(total)",
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            )
        )
        .selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
        )
        .filter(f"count >= {min_share} * total")
        .selectExpr("dimension", "item AS item_id", "count AS estimated_count", "total")
    )
