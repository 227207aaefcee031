"""Streaming jobs that maintain the point ledger and the vote-point table from point transactions and votes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pollscope.functions import alias_columns
from pollscope.functions.times import to_day, month_start
from pollscope.plans.journal import (
    build_journal_entries,
    get_journal,
    build_affected_vote_points,
)
from pollscope.plans.vote_points import drop_null_amounts
from pollscope.session import run_concurrently, small_shuffle_partitions
from pollscope.sources import Warehouse
from pollscope.sources.schemas import EXPORT_COLUMNS, to_ddl
from pollscope.sources.tables import AppendTable, KeyedTable
from pollscope.streaming.landing import LandingZone, batch_label

_BOOKING_COLUMNS = EXPORT_COLUMNS["point_history"]
# Appended to journal labels as long as no file can have been ingested twice.
_DISJOINT_SUFFIX = "-disjoint"


def _booking_table(warehouse: Warehouse, name: str, period: str) -> AppendTable:
    return AppendTable(
        warehouse.spark,
        warehouse.path(name),
        to_ddl(_BOOKING_COLUMNS | {period: "date"}),
        "id",
        period,
    )


def ledger_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of deduplicated transactions with a non-null amount, partitioned by day."""
    return _booking_table(warehouse, "point_ledger", "ds")


def quarantine_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of deduplicated transactions with a null amount, partitioned by month."""
    return _booking_table(warehouse, "point_quarantine", "month")


def start_point_ingest(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that routes incoming point transactions to the ledger or the quarantine table.

    Duplicates of a transaction are identical, so they share a partition. Deduplicating each batch against the ids
    already in its partitions catches arbitrarily late duplicates without state that grows with the ledger. Only
    existing ids within the batch's id ranges are shuffled.
    """
    ledger = ledger_table(warehouse)
    routes = {
        "delta_point IS NOT NULL": ledger,
        "delta_point IS NULL": quarantine_table(warehouse),
    }

    def process_batch(batch: DataFrame, _: int) -> None:
        def append_matching(condition: str) -> None:
            table = routes[condition]
            routed_df = batch.filter(condition).select(
                *_BOOKING_COLUMNS, table.partition
            )
            affected_partitions = [
                value
                for (value,) in routed_df.select(table.partition).distinct().collect()
            ]
            table.append_new(routed_df.distinct(), affected_partitions)

        with small_shuffle_partitions(batch.sparkSession):
            run_concurrently(batch.sparkSession, append_matching, routes)

    partition_cols = alias_columns(
        ds=to_day("created_at"), month=month_start("created_at")
    )
    transactions = landing.stream("point_history").select("*", *partition_cols)
    return landing.start(transactions, ledger.path, process_batch)


def live_vote_points_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``start_vote_points``."""
    return KeyedTable(
        warehouse.spark, warehouse.path("vote_points_live"), ["id", "join_case"]
    )


def _journal_label(batch_id: int, last_label: str | None) -> str:
    """Return a batch's journal label, marked as disjoint while all batches come from the same checkpoint.

    Batches from one checkpoint never share a file, but batches from different checkpoints may. A new checkpoint
    restarts batch ids at 0, so a second batch 0 is not treated as a retry.
    """
    previous, current = (
        batch_label(number) + _DISJOINT_SUFFIX for number in (batch_id - 1, batch_id)
    )
    is_disjoint = last_label is None or (
        batch_id > 0 and last_label in (previous, current)
    )
    return current if is_disjoint else batch_label(batch_id)


def start_vote_points(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that maintains each vote's ordered point transactions, regardless of which arrives first.

    The query itself is stateless. Each batch is appended to a journal once, and the affected rows are rebuilt from
    the journal and upserted.
    """
    table = live_vote_points_table(warehouse)
    journal = get_journal(warehouse, "vote_points_live")
    derived_cols = alias_columns(
        ds=to_day("created_at"), delta_points=drop_null_amounts("delta_points")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_label = journal.last_label()
        label = _journal_label(batch_id, last_label)
        if label != last_label:
            journal.append(batch, label)
        df = build_affected_vote_points(
            journal, may_overlap=not label.endswith(_DISJOINT_SUFFIX)
        )
        table.upsert(
            df.select("id", "join_case", "point_owner", "question_id", *derived_cols),
            batch_label(batch_id),
        )

    entries = build_journal_entries(
        landing.stream("vote_records"), landing.stream("point_history")
    )
    return landing.start(entries, table.path, process_batch)
