"""Reports on purchases and promotion claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, format_string, struct

from pollscope.functions import alias_columns
from pollscope.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    format_month,
    month_start,
    parse_timestamp,
)
from pollscope.operators.joins import union_all
from pollscope.operators.ranking import top, top_n_per_group
from pollscope.operators.summaries import describe, build_histograms
from pollscope.plans.inputs import Inputs
from pollscope.sources import Exports


def purchase_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count purchases by product, by hour of day and by month."""
    counts = (
        Exports(spark, source_dir)
        .log("payment")
        .groupBy(
            *alias_columns(
                product="product_id",
                hour="hour(created_at)",
                month=month_start("created_at"),
            )
        )
        .count()
        .withColumns(
            {"hour": format_string("%02d", "hour"), "month": format_month("month")}
        )
    )
    return (
        counts.unpivot("count", ["product", "hour", "month"], "dimension", "value")
        .filter("value IS NOT NULL")
        .groupBy("dimension", "value")
        .agg(*alias_columns(purchase_count="sum(count)"))
        .orderBy("dimension", "value")
    )


def top_buyers_and_claimers(
    spark: SparkSession, source_dir: str, target: str | None = None, size: int = 10
) -> DataFrame:
    """List the users with the most purchases and those with the most promotion claims."""
    inputs = Inputs(spark, source_dir, target)
    actions = union_all(
        [
            inputs.log("payment").selectExpr("'purchases' AS ranking", "user_id"),
            inputs.promo_receipts().selectExpr("'claims' AS ranking", "user_id"),
        ]
    )
    counts = (
        actions.filter("user_id IS NOT NULL")
        .groupBy("ranking", "user_id")
        .agg(*alias_columns(row_count="count(*)"))
    )
    return top_n_per_group(counts, ["ranking"], [desc("row_count"), "user_id"], size)


def promo_participation(
    spark: SparkSession, source_dir: str, target: str | None = None, size: int = 10
) -> DataFrame:
    """Rank promotions that have a title and an offer by claim count, with reach metrics across all promotions."""
    receipts = Inputs(spark, source_dir, target).promo_receipts()
    per_user = receipts.groupBy("user_id").agg(
        *alias_columns(receipts="count(*)", events="count(DISTINCT event_id)")
    )
    reach_aggs = alias_columns(
        total_receipts="sum(receipts)",
        user_count="count(user_id)",
        mean_events_per_user="avg(events) FILTER (WHERE user_id IS NOT NULL)",
    )
    claim_counts = (
        receipts.filter("title IS NOT NULL AND plus_point_event IS NOT NULL")
        .groupBy("event_id", "title", "plus_point_event")
        .agg(*alias_columns(participation_count="count(*)"))
    )
    ranking = top(claim_counts, [desc("participation_count"), "event_id"], size)
    return ranking.withColumn(
        "reach", per_user.agg(struct(*reach_aggs)).scalar()
    ).select(*ranking.columns, "reach.*")


def _claim_delays(inputs: Inputs) -> DataFrame:
    """Return ``days`` from the start of a titled promotion to each claim, or null if the start cannot be parsed."""
    days = (
        micros_between(parse_timestamp("created_at_event"), "created_at_log")
        / MICROS_PER_DAY
    )
    return (
        inputs.promo_receipts()
        .filter("title IS NOT NULL")
        .select("title", days.alias("days"))
    )


def promo_delay_stats(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Summarise the delay in days from promotion start to claim, per promotion title.

    Whole days are rounded down, so a claim twelve hours early counts as -1.
    """
    delays = _claim_delays(Inputs(spark, source_dir, target))
    whole_day_stats = describe(
        delays.selectExpr("title", "floor(days) AS days"), ["days"], by=["title"]
    )
    exact_means = delays.groupBy("title").agg(
        *alias_columns(mean_delay_days="avg(days)")
    )
    return whole_day_stats.drop("column_name").join(exact_means, "title")


def promo_delay_histograms(
    spark: SparkSession, source_dir: str, target: str | None = None, bins: int = 20
) -> DataFrame:
    """Build a histogram of the days from promotion start to claim for each promotion title."""
    counts = build_histograms(
        _claim_delays(Inputs(spark, source_dir, target)), {"days": bins}, by=["title"]
    )
    return counts.drop("column_name").withColumnRenamed("frequency", "claim_count")
