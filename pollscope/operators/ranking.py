"""Top-N rankings, row numbers and running totals that avoid moving a whole table or large group into one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from pollscope.functions import ColumnOrName, alias_columns
from pollscope.functions.vectors import array_literal
from pollscope.operators.joins import join_null_safe
from pollscope.session import materialize, task_count

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1
_COPIES_PER_TASK = 100_000


def top(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading ``rank`` column. The limit is applied before the ranking window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with their ``rank``.

    For ``n`` below 1,000, Spark applies the per-group limit within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.select(*by, rank.alias("rank"), *df.drop(*by).columns).filter(
        col("rank") <= n
    )


def build_leaderboards(
    df: DataFrame,
    scores: Mapping[str, ColumnOrName],
    tie_breakers: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows for each named score in a single pass, identified by ``ranking`` and ``rank``."""
    entries = [
        struct(*alias_columns(ranking=lit(name), score=score))
        for name, score in scores.items()
    ]
    scored = df.select(inline(array(*entries)), "*")
    return top_n_per_group(scored, ["ranking"], [desc("score"), *tie_breakers], n)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a consecutive 1-based row number (``position``) by ``order_by``, and the ``total`` row count.

    Rows are numbered within each partition after one distributed sort, then offset by the preceding partition sizes.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_block": spark_partition_id(),
                "_row": monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
            }
        )
    )
    partition_sizes = dict(indexed.groupBy("_block").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    position = array_literal(offsets, "bigint")[col("_block")] + col("_row") + 1
    return indexed.select(
        *df.columns,
        position.alias("position"),
        lit(offsets[-1]).cast("bigint").alias("total"),
    )


def with_running_total(
    df: DataFrame, by: Sequence[str], order_col: str, weight_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``weight_col`` over the group's preceding rows in ascending ``order_col`` order.

    Also adds the group's ``total`` weight and the ``lowest`` value of ``order_col``, which must be unique within a
    group. Rows are range-partitioned so that a large group spans many tasks: each partition is summed independently,
    and only the partition totals are combined across the group.
    """
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*by, order_col).withColumn("_block", spark_partition_id())
    )
    partition_keys = [*by, "_block"]
    group_window = Window.partitionBy(*by)
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(weight_col).alias("_weight"), F.min(order_col).alias("_lowest"))
        .select(
            *partition_keys,
            (
                F.sum("_weight").over(group_window.orderBy("_block")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
            F.min("_lowest").over(group_window).alias("lowest"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_sums = partitioned.withColumn(
        "_within", F.sum(weight_col).over(running_window) - col(weight_col)
    )
    preceding_sum = col("_offset") + col("_within")
    return join_null_safe(partial_sums, offsets, partition_keys).select(
        *df.columns, preceding_sum.alias("before"), "total", "lowest"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and add a 1-based ``copy`` index. Counts must be positive.

    Large counts are split into chunks and distributed across tasks before being exploded.
    """
    chunks = df.withColumn(
        "_first", explode(sequence(lit(1), col(count_col), lit(_COPIES_PER_TASK)))
    )
    chunk_end = least(col("_first") + _COPIES_PER_TASK - 1, col(count_col))
    repartitioned = chunks.repartition(task_count(df.sparkSession), *chunks.columns)
    return repartitioned.select(
        *df.columns, explode(sequence("_first", chunk_end)).alias("copy")
    )
