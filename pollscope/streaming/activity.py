"""Streaming activity metrics: per-user counters, hourly participation, and vote and skip rates per category."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pollscope.functions import alias_columns
from pollscope.functions.times import to_day, hour_start
from pollscope.operators.joins import IdRangeFilter
from pollscope.plans.activity import ACTIVITY_SOURCES, count_activity
from pollscope.session import materialize
from pollscope.sources import Warehouse
from pollscope.sources.tables import KeyedTable, Table
from pollscope.streaming.landing import LandingZone, batch_label

# Each hour's users are bucketed into id ranges of this width to bound the size of each state entry.
_IDS_PER_RANGE = 4_096


def user_counters_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``start_user_counters``."""
    return KeyedTable(warehouse.spark, warehouse.path("user_counters"), ["user_id"])


def start_user_counters(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that maintains the eight activity counters, upserting only the users affected by each batch."""
    table = user_counters_table(warehouse)
    counters = count_activity(*map(landing.stream, ACTIVITY_SOURCES))
    return landing.start(
        counters,
        table.path,
        lambda batch, batch_id: table.upsert(batch, batch_label(batch_id)),
    )


def _hourly_parts_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.spark, warehouse.path("hourly_vote_parts"), ["hour_start", "id_range"]
    )


def start_hourly_votes(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that counts votes and exact distinct voters and chosen users per hour for ``hourly_votes``.

    Each user belongs to one id range, so per-range distinct counts are additive and a busy hour spans many tasks.
    """
    table = _hourly_parts_table(warehouse)
    aggs = alias_columns(
        vote_count="count_if(is_voter)",
        voter_count="array_size(collect_set(user) FILTER (WHERE is_voter))",
        chosen_count="array_size(collect_set(user) FILTER (WHERE NOT is_voter))",
    )
    partials = (
        landing.stream("vote_records")
        .selectExpr(
            "created_at",
            "stack(2, user_id, true, chosen_user_id, false) AS (user, is_voter)",
        )
        .groupBy(
            *alias_columns(
                hour_start=hour_start("created_at"),
                id_range=f"user DIV {_IDS_PER_RANGE}",
            )
        )
        .agg(*aggs)
    )
    return landing.start(
        partials,
        table.path,
        lambda batch, batch_id: table.upsert(batch, batch_label(batch_id)),
    )


def hourly_votes(warehouse: Warehouse) -> DataFrame:
    """Return hourly counts of votes, distinct voters and distinct chosen users for the data processed so far."""
    aggs = {
        name: f"sum({name})" for name in ("vote_count", "voter_count", "chosen_count")
    }
    return (
        _hourly_parts_table(warehouse)
        .read()
        .groupBy("hour_start")
        .agg(*alias_columns(**aggs))
    )


def category_rates_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``start_category_rates``."""
    return warehouse.table("category_rates")


def start_category_rates(
    landing: LandingZone, warehouse: Warehouse, labels: DataFrame
) -> StreamingQuery:
    """Start a stream of daily vote and skip rates per category. ``labels`` maps each ``question_id`` to its category.

    Each batch is pre-aggregated by day and question before joining the labels, so popular questions cause no skew.
    The table has one row per day and category and serves as the state: each batch is merged into it exactly once.
    """
    table = category_rates_table(warehouse)
    sorted_labels = labels.select("question_id", "category_nlp").sortWithinPartitions(
        "question_id"
    )
    categories = warehouse.publish("category_rates_labels", sorted_labels)
    aggs = {
        "piece_count": "count(*)",
        "voted": "sum(coalesce(is_voted, 0))",
        "skipped": "sum(coalesce(is_skipped, 0))",
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_label = table.last_label()
        if last_label == batch_label(batch_id):
            return
        batch_counts = batch.groupBy(
            to_day("created_at").alias("ds"), "question_id"
        ).agg(*alias_columns(**aggs))
        question_counts = materialize(batch_counts)
        batch_categories = IdRangeFilter(question_counts.select("question_id")).narrow(
            categories, "question_id"
        )
        partials = question_counts.join(batch_categories, "question_id", "left")
        if last_label is not None:
            partials = partials.unionByName(table.read(), allowMissingColumns=True)
        totals = partials.groupBy("ds", "category_nlp").agg(
            *alias_columns(**{name: f"sum({name})" for name in aggs})
        )
        rates = totals.selectExpr(
            "*",
            "voted / piece_count AS vote_rate",
            "skipped / piece_count AS skip_rate",
        )
        table.publish(rates, batch_label(batch_id))

    return landing.start(landing.stream("question_pieces"), table.path, process_batch)
