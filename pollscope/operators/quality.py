"""Data quality checks: row counts, nulls and duplicates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pollscope.functions import alias_columns
from pollscope.operators.joins import union_all


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones. No Parquet columns are read."""
    tagged_df = union_all(
        df.selectExpr(f"{index} AS source") for index, df in enumerate(tables.values())
    )
    counts_df = tagged_df.agg(
        *alias_columns(
            **{name: f"count_if(source = {index})" for index, name in enumerate(tables)}
        )
    )
    return counts_df.unpivot([], list(tables), "table_name", "row_count")


def _all_not_null_sql(df: DataFrame) -> str:
    return " AND ".join(f"`{column}` IS NOT NULL" for column in df.columns)


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Return rows with no nulls. Unlike ``dropna``, the predicate is pushed down through joins and into scans."""
    return df.filter(_all_not_null_sql(df))


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Return rows with a null in at least one column."""
    return df.filter(f"NOT ({_all_not_null_sql(df)})")


def count_nulls(df: DataFrame) -> DataFrame:
    """Compute ``null_count`` per ``column_name``, plus table-level ``row_count`` and ``incomplete_rows``, in one scan."""
    totals_df = df.selectExpr(
        "count(*) AS _rows",
        f"count_if(NOT ({_all_not_null_sql(df)})) AS _incomplete",
        *[f"count(*) - count(`{column}`) AS `{column}`" for column in df.columns],
    )
    return totals_df.unpivot(
        ["_rows", "_incomplete"], None, "column_name", "null_count"
    ).selectExpr(
        "column_name",
        "_rows AS row_count",
        "null_count",
        "_incomplete AS incomplete_rows",
    )


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``row_count``, ``duplicate_rows``, ``distinct_keys`` and ``duplicate_keys``.

    Duplicate counts exclude the first occurrence. ``distinct_keys`` ignores nulls, while ``duplicate_keys`` treats
    them as a single key.
    """
    row_counts_df = df.groupBy(*df.columns).agg(*alias_columns(_copies="count(*)"))
    key_counts_df = row_counts_df.groupBy(key).agg(
        *alias_columns(_rows="sum(_copies)", _distinct_rows="count(*)")
    )
    return key_counts_df.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        "coalesce(sum(_rows - _distinct_rows), 0) AS duplicate_rows",
        f"count(`{key}`) AS distinct_keys",
        "coalesce(sum(_rows - 1), 0) AS duplicate_keys",
    )
