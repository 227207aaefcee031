"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from pollscope.session import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20

_COMPRESSION_MARGIN = 100
_MAX_PUSHED_KEYS = 10_000
_MAX_PUSHDOWN_RANGES = 32
_RANGE_BITS = 4
_KEY_SAMPLE_FRACTION = 0.01
_SLICES_PER_PARTITION = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_names = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_name)) for key, right_name in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), conditions, how).drop(
        *right_names.values()
    )


def join_large(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join two potentially large tables with a sort-merge join, which spills instead of running out of memory.

    Spark's size estimates use compressed bytes and ignore the rows added by ``explode``, so without the hint it
    could broadcast millions of rows.
    """
    return left.join(right.hint("merge"), on, how)


def _variable_size_exprs(rows: DataFrame) -> list[str]:
    """Return a SQL expression estimating the size in bytes of each variable-width column's value."""
    string_exprs = [
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    nested_exprs = [
        f"string(`{field.name}`)"
        for field in rows.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    return [
        f"coalesce(octet_length({expr}), 0)" for expr in string_exprs + nested_exprs
    ]


def _fits_broadcast_limits(rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check whether the row count and uncompressed size are within the broadcast limits."""
    row_bytes_sql = " + ".join(
        [f"{8 * (len(rows.columns) + 1)}L", *_variable_size_exprs(rows)]
    )
    [(row_count, size_bytes)] = rows.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
    ).collect()
    return row_count <= max_rows and size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the row count and size are within the limits.

    Otherwise the downstream join shuffles, and adaptive query execution splits any skewed partitions.
    """
    rows = materialize(rows)
    return broadcast(rows) if _fits_broadcast_limits(rows, max_rows) else rows


class IdRangeFilter:
    """Pre-filters tables by an id set of any size before a shuffle.

    Ids are bucketed into progressively wider ranges until there are few enough to broadcast. The filter has no false
    negatives, but nearby ids may pass as false positives. A few intervals covering all ranges are pushed down to the
    scan, which can then skip most of a table that is sorted by id.
    """

    def __init__(self, ids: DataFrame, max_ranges: int = MAX_BROADCAST_ROWS):
        ranges_df = ids.toDF("_range")
        self._shift = 0
        range_count = 0
        while self._shift == 0 or range_count > max(max_ranges, 2**_RANGE_BITS):
            ranges_df = materialize(
                ranges_df.selectExpr(f"_range >> {_RANGE_BITS} AS _range")
                .dropna()
                .distinct()
            )
            self._shift += _RANGE_BITS
            [(range_count, min_range, max_range)] = ranges_df.selectExpr(
                "count(*)", "min(_range)", "max(_range)"
            ).collect()
        self._ranges = broadcast(ranges_df)
        span_id = F.expr(
            f"_range div {(max_range - min_range) // _MAX_PUSHDOWN_RANGES + 1 if range_count else 1}"
        )
        spans = (
            ranges_df.coalesce(1)
            .groupBy(span_id)
            .agg(F.min("_range"), F.max("_range"))
            .collect()
        )
        self._spans = [
            (first << self._shift, ((last + 1) << self._shift) - 1)
            for _, first, last in spans
        ]

    def narrow(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Return the rows whose id falls in one of the ranges."""
        span_predicate = " OR ".join(
            f"{id_column} >= {first}L AND {id_column} <= {last}L"
            for first, last in self._spans
        )
        prefiltered_df = rows.filter(span_predicate or "false")
        return prefiltered_df.join(
            self._ranges, F.expr(f"{id_column} >> {self._shift} = _range"), "semi"
        )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_estimated_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    """Check whether ``rows`` is safe to broadcast.

    Spark's estimate uses compressed bytes, so a small estimate is verified against the data unless the margin is wide.
    """
    has_margin = _estimate_size_bytes(rows) * _COMPRESSION_MARGIN <= MAX_BROADCAST_BYTES
    return _is_estimated_broadcastable(rows) and (
        has_margin or _fits_broadcast_limits(rows.coalesce(1))
    )


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Estimate the hot keys and the number of salt buckets (``_slices``) each needs from a sample.

    A key is hot if its rows exceed one slice of a shuffle partition, so there are fewer hot keys than total slices.
    """
    total_slices = _SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts_df = (
        rows.select(key).sample(_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    row_fraction = col("count") / key_counts_df.agg(F.sum("count")).scalar()
    return materialize(
        key_counts_df.select(
            key, ceil(row_fraction * total_slices).alias("_slices")
        ).filter("_slices > 1")
    )


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join a large fact table to a dimension table of any size.

    A small dimension is broadcast. Otherwise hot keys are salted with a hash of the ``spread_by`` column, and only
    their dimension rows are replicated. Hot keys are estimated from ``keys_like``, a DataFrame with a similar key
    distribution that is cheaper to scan, or from ``fact_df`` by default. The estimate only affects load balancing;
    it never changes the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}.")
    if _is_broadcastable(dimension_df):
        return fact_df.join(broadcast(dimension_df), key, how)

    hot_keys_df = broadcast(
        _find_hot_keys(fact_df if keys_like is None else keys_like, key)
    )
    salt_buckets = coalesce("_slices", lit(1))
    # Null join keys never match, so those rows can go to any partition.
    salt = when(col(key).isNull(), xxhash64(spread_by)).otherwise(
        pmod(xxhash64(spread_by), salt_buckets)
    )
    salted_df = (
        fact_df.join(hot_keys_df, key, "left").withColumn("_salt", salt).drop("_slices")
    )
    replicated_df = dimension_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_buckets - 1))
    )
    # Force a sort-merge join if a misleadingly small estimate could trigger a broadcast of either side.
    # Otherwise Spark may still broadcast the dimension after column pruning.
    join_fn = (
        partial(join_large, salted_df)
        if _is_estimated_broadcastable(fact_df)
        or _is_estimated_broadcastable(dimension_df)
        else salted_df.join
    )
    return join_fn(replicated_df.drop("_slices"), [key, "_salt"], how).drop("_salt")


def attach_details(report: DataFrame, details_df: DataFrame, key: str) -> DataFrame:
    """Enrich a small report, such as a top ten, by left-joining a large table that is unique on ``key``.

    The report's keys are pushed down as a filter on the large table's scan, unless there are too many.
    """
    report = materialize(report)
    keys = [row[key] for row in report.select(key).take(_MAX_PUSHED_KEYS + 1)]
    lookup_df = (
        broadcast(details_df.filter(col(key).isin(keys)))
        if len(keys) <= _MAX_PUSHED_KEYS
        else details_df
    )
    joined_df = report.join(lookup_df, key, "left")
    return joined_df.select(*report.columns, *details_df.drop(key).columns)
