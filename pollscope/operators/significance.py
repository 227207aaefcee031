"""Significance tests for group differences in numeric columns, computed from frequency tables of the full data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    struct,
    try_divide,
    when,
)

from pollscope.functions.distributions import chi_squared_sf, f_sf
from pollscope.operators.joins import broadcast_if_small
from pollscope.operators.summaries import (
    count_frequencies,
    pad_frequencies,
    quantile,
    with_cumulative_counts,
    sum_squared_deviations,
    weighted_mean,
)

SIGNIFICANCE_LEVEL = 0.05
# Smaller p-values add no information and are reported as 0.
MIN_P_VALUE = 1e-12


def _group_frequencies(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    return count_frequencies(df, columns, [group_col]).filter(
        col("value").isNotNull() & col(group_col).isNotNull()
    )


def _anova_sums_of_squares(
    counts: DataFrame, group_col: str, columns: Sequence[str], score: Column
) -> DataFrame:
    """Compute the one-way ANOVA sums of squares of ``score``, ``between`` and ``within`` groups, for each column."""
    group_stats = counts.groupBy("column_name", group_col).agg(
        F.sum("frequency").alias("frequency"),
        weighted_mean(score).alias("mean"),
        when(F.min(score) < F.max(score), sum_squared_deviations(score))
        .otherwise(0.0)
        .alias("within"),
    )
    per_column = pad_frequencies(group_stats, columns).groupBy("column_name")
    return per_column.agg(
        F.sum("frequency").alias("n"),
        count(group_col).cast("int").alias("k"),
        sum_squared_deviations(col("mean")).alias("between"),
        F.sum("within").alias("within"),
    )


def _build_test_result(
    anova: DataFrame, statistic: Column, tail_probability: Column
) -> DataFrame:
    p_value = col("p_value")
    return (
        anova.withColumn("statistic", when(col("k") > 1, statistic))
        .withColumn("p_value", tail_probability)
        .select(
            "column_name",
            "n",
            "k",
            "statistic",
            when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value).alias("p_value"),
            (p_value < SIGNIFICANCE_LEVEL).alias("is_significant"),
        )
    )


def kruskal_wallis(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Run the Kruskal-Wallis H test for group differences on each column. Constant columns yield nulls.

    Tied values get their average rank. The tie-corrected H is the between-group fraction of the rank variance,
    multiplied by n - 1.
    """
    group_counts = collect_list(struct(group_col, "frequency")).alias("per_group")
    counts = _group_frequencies(df, group_col, columns)
    pooled = counts.groupBy("column_name", "value").agg(
        F.sum("frequency").alias("frequency"), group_counts
    )
    centered_rank = col("before") + (col("frequency") - col("total")) / 2
    ranks = with_cumulative_counts(pooled).select(
        "column_name", centered_rank.alias("rank"), inline("per_group")
    )
    anova = _anova_sums_of_squares(ranks, group_col, columns, col("rank"))
    statistic = (col("n") - 1) * try_divide("between", col("between") + col("within"))
    return _build_test_result(
        anova, statistic, chi_squared_sf(col("statistic"), col("k") - 1)
    )


def levene(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Run Levene's test for equal variances on each column, using absolute deviations from exact group medians.

    Returns nulls when the deviations are constant within every group.
    """
    counts = with_cumulative_counts(
        _group_frequencies(df, group_col, columns), [group_col]
    )
    medians = counts.groupBy("column_name", group_col).agg(
        quantile(0.5).alias("median")
    )
    with_medians = counts.join(broadcast_if_small(medians), ["column_name", group_col])
    anova = _anova_sums_of_squares(
        with_medians, group_col, columns, F.abs(col("value") - col("median"))
    )
    dof_between = col("k") - 1
    dof_within = col("n") - col("k")
    statistic = try_divide(col("between") * dof_within, col("within") * dof_between)
    return _build_test_result(
        anova, statistic, f_sf(col("statistic"), dof_between, dof_within)
    )
