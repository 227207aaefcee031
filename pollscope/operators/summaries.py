"""Exact descriptive statistics.

All statistics use a frequency table, so repeated values are aggregated before the first shuffle, and quantiles are
derived from a distributed running total. Spark's built-in ``percentile`` would collect all distinct values in one task.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from pollscope.functions.numbers import sum_or_zero
from pollscope.functions.vectors import array_literal
from pollscope.operators.joins import broadcast_if_small, join_null_safe, union_all
from pollscope.operators.ranking import with_running_total
from pollscope.session import materialize


def count_frequencies(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``frequency`` of each ``value`` per group and ``column_name``.

    Nulls get frequency 0, so all-null groups stay in the output without affecting any statistic.
    """
    unpivoted = df.unpivot(list(by), list(columns), "column_name", "value")
    return unpivoted.groupBy(*by, "column_name", "value").agg(
        F.count("value").alias("frequency")
    )


def with_cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the count of smaller values (``before``) and of all values (``total``) to a frequency table."""
    return with_running_total(counts, [*by, "column_name"], "value", "frequency")


def quantile(probability: float) -> Column:
    """Aggregate one column's ``with_cumulative_counts`` rows into an exact, linearly interpolated quantile."""
    position = (col("total") - 1) * lit(Decimal(str(probability)))
    lower = F.max(when(col("before") <= floor(position), col("value"))).cast("double")
    upper = F.max(when(col("before") <= ceil(position), col("value"))).cast("double")
    return lower + (upper - lower) * F.max((position - floor(position)).cast("double"))


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return the exact quantiles of a column, or None for each if it has no non-null values."""
    return list(
        with_cumulative_counts(count_frequencies(df, [column]))
        .agg(*[quantile(p) for p in probabilities])
        .first()
    )


def with_quantile_bins(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Assign each row a 1-based ``bin`` by exact quantiles of a column, with its ``lower_edge`` and ``upper_edge``.

    Bins are right-inclusive, and the first also includes the minimum. Equal values always share a bin, so bins can
    differ in size or be empty. Raises ``ValueError`` on duplicate edges.
    """
    edges = exact_quantiles(df, column, [i / num_bins for i in range(num_bins + 1)])
    if edges[0] is not None and len(set(edges)) < len(edges):
        raise ValueError(
            f"{column} has too many equal values for {num_bins} bins: their edges would be {edges}."
        )
    edge_array = array_literal(edges)
    bin_number = sum(
        (col(column) > edge_array[i]).cast("int") for i in range(1, num_bins)
    ) + lit(1)
    return df.withColumn("bin", bin_number).withColumns(
        {
            "lower_edge": element_at(edge_array, col("bin")),
            "upper_edge": edge_array[col("bin")],
        }
    )


def weighted_mean(value: Column) -> Column:
    """Return the weighted mean of ``value`` as an aggregate over a frequency table."""
    return try_divide(
        F.sum(value.cast("double") * col("frequency")), F.sum("frequency")
    )


def sum_squared_deviations(value: Column) -> Column:
    """Return the sum of squared deviations from the mean as an aggregate over a frequency table.

    Subtract an offset within the range of the values first, to avoid catastrophic cancellation.
    """
    return F.abs(weighted_mean(value**2) - weighted_mean(value) ** 2) * F.sum(
        "frequency"
    )


def pad_frequencies(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pad a frequency table to one zero-frequency row per column, so every column is reported even for empty input."""
    placeholders = counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("frequency")
    )
    return union_all([counts.filter("frequency > 0"), placeholders])


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``min``, exact quartiles and ``max`` per group and ``column_name``."""
    counts = count_frequencies(df, columns, by)
    return describe_frequencies(counts if by else pad_frequencies(counts, columns), by)


def describe_frequencies(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``describe`` statistics from an existing frequency table."""
    n = F.sum("frequency")
    sum_of_squares = sum_squared_deviations(col("value").cast("double") - col("lowest"))
    return (
        with_cumulative_counts(counts, by)
        .groupBy(*by, "column_name")
        .agg(
            n.alias("n"),
            weighted_mean(col("value")).alias("mean"),
            when(n > 1, sqrt(sum_of_squares / (n - 1))).alias("std"),
            F.min("value").alias("min"),
            quantile(0.25).alias("p25"),
            quantile(0.5).alias("p50"),
            quantile(0.75).alias("p75"),
            F.max("value").alias("max"),
        )
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per ``column_name``, with fences at ``iqr_multiplier`` IQRs."""
    counts = with_cumulative_counts(
        pad_frequencies(count_frequencies(df, columns), columns)
    )
    quartiles = counts.groupBy("column_name").agg(
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    low_fence = q1 - iqr_multiplier * (q3 - q1)
    high_fence = q3 + iqr_multiplier * (q3 - q1)
    return (
        counts.join(broadcast(quartiles), "column_name")
        .groupBy("column_name", "q1", "median", "q3")
        .agg(
            F.sum("frequency").alias("n"),
            least(F.min(when(value >= low_fence, value)), q1).alias("whisker_low"),
            greatest(F.max(when(value <= high_fence, value)), q3).alias("whisker_high"),
            sum_or_zero(
                when(~value.between(low_fence, high_fence), col("frequency"))
            ).alias("outlier_count"),
        )
        .select(
            "column_name",
            "n",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "outlier_count",
        )
    )


def build_histograms(
    df: DataFrame, bins: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Build equal-width histograms per group with the given number of bins per column, including empty bins.

    Bins are left-inclusive, and the last also includes its upper edge. Integers are binned with exact arithmetic.
    A constant column gets a range of width 1 centered on its value; an empty or all-null column produces no rows.
    """
    keys = [*by, "column_name"]
    counts = materialize(
        count_frequencies(df, list(bins), by).filter(col("value").isNotNull())
    )
    num_bins = coalesce(
        *[when(col("column_name") == name, count) for name, count in bins.items()]
    )
    ranges = counts.groupBy(*keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )

    is_integral = isinstance(counts.schema["value"].dataType, IntegralType)
    value, low, high = (
        col(name).cast("decimal(20)" if is_integral else "double")
        for name in ("value", "low", "high")
    )
    scaled = (value - low) * num_bins
    raw_index = (
        call_function("div", scaled, high - low)
        if is_integral
        else floor(scaled / (high - low))
    )
    bin_index = (
        when(low < high, least(raw_index, num_bins - 1))
        .otherwise(num_bins / 2)
        .cast("int")
    )
    bin_frequencies = (
        join_null_safe(counts, broadcast_if_small(ranges), keys)
        .groupBy(*keys, bin_index.alias("bin"))
        .agg(F.sum("frequency").alias("frequency"))
    )

    start = when(low < high, low.cast("double")).otherwise(low.cast("double") - 0.5)
    width = when(low < high, (high - low).cast("double")).otherwise(1.0)
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), num_bins - 1)))
    return join_null_safe(all_bins, bin_frequencies, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (start + width * col("bin") / num_bins).alias("lower_edge"),
        (start + width * (col("bin") + 1) / num_bins).alias("upper_edge"),
        coalesce("frequency", lit(0)).alias("frequency"),
    )


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` and ``share`` of each ``value`` (as a string) per ``column_name``, ignoring nulls."""
    string_df = df.select(*[col(column).cast("string") for column in columns])
    counts = materialize(
        count_frequencies(string_df, columns).filter(col("value").isNotNull())
    )
    total_per_column = counts.groupBy("column_name").agg(
        F.sum("frequency").alias("total")
    )
    return counts.join(broadcast(total_per_column), "column_name").select(
        "column_name",
        "value",
        "frequency",
        (col("frequency") / col("total")).alias("share"),
    )
