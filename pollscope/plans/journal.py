"""Journal of the votes and bookings ingested by an incremental job, sorted by vote ID.

Votes and bookings may arrive out of order and months apart. Each batch is appended to the journal, and only the rows
of the affected votes are rebuilt from it. This handles arbitrarily late data without keeping state in memory
between runs.
"""

from pyspark.sql import Column, DataFrame

from pollscope.operators.joins import IdRangeFilter, union_all
from pollscope.operators.ranking import top_n_per_group
from pollscope.plans.vote_points import (
    OWNER_KEY,
    join_bookings,
    select_vote_bookings,
    explode_vote_roles,
)
from pollscope.sources import Warehouse
from pollscope.sources.schemas import to_ddl
from pollscope.sources.tables import SortedLog

_KEY_COLUMNS = dict.fromkeys(OWNER_KEY, "bigint")
_VOTE_COLUMNS = {
    "join_case": "string",
    "question_id": "bigint",
    "created_at": "timestamp_ntz",
}
_BOOKING_COLUMNS = {
    "booking_id": "bigint",
    "booked_at": "timestamp_ntz",
    "delta_point": "bigint",
}
# Row lineage, which distinguishes a booking duplicated in the export from one that was ingested twice.
_ORIGIN_COLUMNS = {"origin_file": "bigint", "origin_row": "bigint"}

# A rewritten file gets a new ID and is treated as a new file.
ORIGIN_FILE = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def get_journal(warehouse: Warehouse, table: str) -> SortedLog:
    """Return the journal stored alongside ``table``."""
    schema = to_ddl(_KEY_COLUMNS | _VOTE_COLUMNS | _BOOKING_COLUMNS | _ORIGIN_COLUMNS)
    return SortedLog(
        warehouse.spark, warehouse.path(f"{table}_journal"), schema, order="id"
    )


def build_journal_entries(
    vote_records: DataFrame, point_history: DataFrame
) -> DataFrame:
    """Build journal entries from file-backed inputs: one per vote role and one per booking that references a vote."""
    origin_exprs = [
        f"{ORIGIN_FILE} AS origin_file",
        "_metadata.row_index AS origin_row",
    ]
    votes, points = (
        df.selectExpr("*", *origin_exprs) for df in (vote_records, point_history)
    )
    roles = explode_vote_roles(votes, *_ORIGIN_COLUMNS).select(
        *_KEY_COLUMNS, *_VOTE_COLUMNS, *_ORIGIN_COLUMNS
    )
    return union_all([roles, select_vote_bookings(points, *_ORIGIN_COLUMNS)])


def _select_roles(entries: DataFrame) -> DataFrame:
    return entries.filter("join_case IS NOT NULL").select(*_KEY_COLUMNS, *_VOTE_COLUMNS)


def _select_bookings(entries: DataFrame) -> DataFrame:
    return entries.filter("join_case IS NULL").select(
        *_KEY_COLUMNS, *_BOOKING_COLUMNS, *_ORIGIN_COLUMNS
    )


def _deduplicate_roles(roles: DataFrame) -> DataFrame:
    """Deduplicate roles, reusing the shuffle and sort already required by the bookings join."""
    return top_n_per_group(
        roles.repartition(*OWNER_KEY), roles.columns, OWNER_KEY, 1
    ).drop("rank")


def build_affected_vote_points(
    journal: SortedLog, is_valid: Column | None = None, may_overlap: bool = True
) -> DataFrame:
    """Rebuild the vote-point rows affected by the latest batch, using all valid journal entries.

    If ``may_overlap`` is true, bookings ingested by multiple batches are deduplicated at the cost of an extra shuffle.
    """
    entries = journal.read() if is_valid is None else journal.read().filter(is_valid)
    if len(journal.live_versions()) == 1:
        # The first batch, often a full historical load, affects every row and has no earlier batch to overlap with.
        return join_bookings(
            _deduplicate_roles(_select_roles(entries)), _select_bookings(entries)
        )
    latest_batch = journal.last_added()
    candidates = IdRangeFilter(latest_batch.select("id")).narrow(entries, "id")
    affected_roles = _select_roles(candidates).join(
        latest_batch.select(*OWNER_KEY).distinct(), OWNER_KEY, "semi"
    )
    return join_bookings(
        _deduplicate_roles(affected_roles),
        (
            _select_bookings(candidates).distinct()
            if may_overlap
            else _select_bookings(candidates)
        ),
    )
