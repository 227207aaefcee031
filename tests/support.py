"""Helpers for comparing Spark results with DuckDB and writing small test exports."""

import math
import re
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pollscope.sources.schemas import DECLARED_COLUMNS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
}

NOON = datetime(2023, 5, 1, 12)

# Default values for columns omitted from a test row.
DEFAULT_VALUES = {
    "created_at": NOON,
    "opening_time": NOON,
    "is_superuser": 0,
    "is_staff": 0,
    "gender": "F",
    "point": 100,
    "is_push_on": 1,
    "ban_status": "N",
    "report_count": 0,
    "alarm_count": 0,
    "pending_chat": 0,
    "pending_votes": 0,
    "group_id": 1,
    "grade": 2,
    "class_num": 3,
    "school_id": 1,
    "address": "서울 종로구",
    "student_count": 300,
    "school_type": "M",
    "status": "F",
    "is_voted": 1,
    "is_skipped": 0,
}


def axis(index: int, length: float = 1.0) -> list[float]:
    """Return a 32-dimensional one-hot embedding scaled by ``length``."""
    return [length if position == index else 0.0 for position in range(32)]


DEFAULT_TABLES = {
    "class_groups": [{"id": 1}],
    "schools": [{"id": 1}],
    "topics": [
        {
            "id": topic_id,
            "name": f"topic {topic_id}",
            "phrases": ["about", str(topic_id)],
            "embedding": axis(topic_id),
        }
        for topic_id in (3, 1, 2, 5, 4)
    ],
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the export table's declared schema."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[dtype]
            for name, dtype in DECLARED_COLUMNS[table_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([DEFAULT_VALUES | row for row in rows], schema), path
    )


def write_exports(folder: Path, **tables: list[dict]) -> str:
    """Write all export tables. Omitted tables are empty, except for a default class, school and five topics."""
    for name in DECLARED_COLUMNS:
        write_rows(
            folder / f"{name}.parquet", name, (DEFAULT_TABLES | tables).get(name, [])
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query over a folder of exports."""
    with duckdb.connect() as connection:
        for name in DECLARED_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            str(value)
            for value, dtype in zip(row, dtypes, strict=True)
            if not pa.types.is_floating(dtype)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    dtypes = table.schema.types
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_plan_nodes(df: DataFrame, node_type: str) -> int:
    """Count physical plan nodes of the given type, including those in subqueries."""
    return len(
        re.findall(rf"^\(\d+\) {node_type}\b", get_physical_plan(df), re.MULTILINE)
    )


def vote(
    vote_id: int,
    voter_id: int,
    chosen_id: int | None,
    timestamp: datetime = NOON,
    **extra_columns: object,
) -> dict:
    """Build a ``vote_records`` row."""
    return {
        "id": vote_id,
        "user_id": voter_id,
        "chosen_user_id": chosen_id,
        "created_at": timestamp,
        **extra_columns,
    }


def make_point_history_row(
    record_id: int,
    user_id: int,
    vote_id: int | None,
    amount: int | None,
    timestamp: datetime = NOON,
) -> dict:
    """Build a ``point_history`` row."""
    return {
        "id": record_id,
        "user_id": user_id,
        "user_question_record_id": vote_id,
        "delta_point": amount,
        "created_at": timestamp,
    }
