"""Deterministic random sampling with an exact sample size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from pollscope.operators.joins import broadcast_if_small, join_null_safe


def hash_uniform(key_col: str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in (0, 1], independent of row order and partitioning."""
    return (shiftrightunsigned(xxhash64(lit(seed), key_col), 11) + 1) / float(2**53)


def sample_per_group(
    df: DataFrame, key_col: str, n: int, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample ``n`` rows from each group without replacement, keeping all rows of smaller groups.

    ``key_col`` must uniquely identify a row. Adds ``draw``, a 1-based index within the group, and ``population``, the
    group size. ``df`` is read twice, so materialize it first if it is expensive to compute.

    Selects the rows with the lowest hash values. Rows far above the expected cutoff are filtered out before the
    shuffle; the safety margin keeps the probability of dropping a row that belongs in the sample below 1e-20.
    """
    group_sizes = df.groupBy(*by).agg(count("*").alias("population"))
    if by:
        with_population = join_null_safe(df, broadcast_if_small(group_sizes), by)
    else:
        with_population = df.withColumn(
            "population", lit(group_sizes.first().population).cast("bigint")
        )
    hash_value = hash_uniform(key_col, seed)
    candidates = with_population.filter(
        hash_value * col("population") <= n + 10 * math.sqrt(n) + 100
    )
    sample_rank = row_number().over(
        Window.partitionBy(*by).orderBy(hash_value, key_col)
    )
    return candidates.withColumn("draw", sample_rank).filter(col("draw") <= n)
