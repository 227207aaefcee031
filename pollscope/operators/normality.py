"""Shapiro-Wilk normality test, using the approximation in Royston (1995), Applied Statistics 44(4), remark AS R94."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    row_number,
    signum,
    sqrt,
    var_pop,
    when,
)

from pollscope.functions.distributions import normal_quantile, normal_sf

# The approximation is calibrated for samples up to this size.
MAX_SAMPLE_SIZE = 5_000

# Royston's polynomial coefficients, lowest degree first. The first two polynomials correct the weights of the two
# outermost pairs of order statistics. The rest normalise W, as functions of n for 4 <= n <= 11 and of ln n for n > 11.
_OUTER_PAIR_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_PAIR_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_BOUND_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient, reversed(coefficients), lit(0.0)
    )


def _aggregate_normal_scores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's order statistics and expected normal scores into the sums needed to compute W."""
    window = Window.partitionBy(*keys)
    value = col("value")
    score = col("score")
    n = col("n")
    rank = col("place")
    scored_df = df.withColumns(
        {
            "n": count(value).over(window),
            "place": row_number().over(window.orderBy(value.asc_nulls_last())),
        }
    ).withColumn(
        "score", when(value.isNotNull(), normal_quantile((rank - 0.375) / (n + 0.25)))
    )

    depth = least(rank, n + 1 - rank)
    is_outer_pair = depth == 1
    is_second_pair = (depth == 2) & (n > 5)

    def sum_if(condition: Column, term: Column) -> Column:
        return F.sum(when(condition, term).otherwise(0.0))

    return scored_df.groupBy(*keys, "n").agg(
        sqrt(F.sum(score**2)).alias("score_norm"),
        (sum_if(is_outer_pair, F.abs(score)) / 2).alias("outer_score"),
        (sum_if(is_second_pair, F.abs(score)) / 2).alias("second_score"),
        sum_if(is_outer_pair, signum(score) * value).alias("outer_gap"),
        sum_if(is_second_pair, signum(score) * value).alias("second_gap"),
        sum_if(~is_outer_pair & ~is_second_pair, score**2).alias("inner_squares"),
        sum_if(~is_outer_pair & ~is_second_pair, score * value).alias("inner_product"),
        (var_pop(value) * n).alias("deviations"),
    )


def _w_statistic() -> Column:
    n = col("n")

    def compute_weight(score_column: str, correction_coeffs: Sequence[float]) -> Column:
        return col(score_column) / col("score_norm") + _evaluate_polynomial(
            correction_coeffs, n**-0.5
        )

    outer_weight = compute_weight("outer_score", _OUTER_PAIR_COEFFS)
    second_weight = when(
        n > 5, compute_weight("second_score", _SECOND_PAIR_COEFFS)
    ).otherwise(0.0)
    inner_scale = sqrt(
        (1 - 2 * outer_weight**2 - 2 * second_weight**2) / col("inner_squares")
    )
    slope = (
        outer_weight * col("outer_gap")
        + second_weight * col("second_gap")
        + inner_scale * col("inner_product")
    )
    numerator = when(n == 3, col("outer_gap") ** 2 / 2).otherwise(slope**2)
    w = when(
        col("outer_gap") > 0, least(numerator / col("deviations"), lit(1.0))
    ).otherwise(1.0)
    return when(n >= 3, w)


def _p_value(w: Column, n: Column) -> Column:
    log_one_minus_w = log1p(-w)
    small_n_z = (
        -log(_evaluate_polynomial(_SMALL_N_BOUND_COEFFS, n) - log_one_minus_w)
        - _evaluate_polynomial(_SMALL_N_MEAN_COEFFS, n)
    ) * exp(-_evaluate_polynomial(_SMALL_N_LOG_STD_COEFFS, n))
    large_n_z = (
        log_one_minus_w - _evaluate_polynomial(_LARGE_N_MEAN_COEFFS, log(n))
    ) * exp(-_evaluate_polynomial(_LARGE_N_LOG_STD_COEFFS, log(n)))
    exact_p_value = greatest(6 / math.pi * (asin(sqrt(w)) - math.pi / 3), lit(0.0))
    return (
        when(w == 1, 1.0)
        .when(n == 3, exact_p_value)
        .otherwise(normal_sf(when(n <= 11, small_n_z).otherwise(large_n_z)))
    )


def shapiro_wilk(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the sample size ``n``, test statistic ``w`` and ``p_value`` for each group and ``column_name``.

    The test is only valid for up to ``MAX_SAMPLE_SIZE`` values, so sample larger groups first. Both ``w`` and
    ``p_value`` are 1 for constant samples and null for fewer than three values.
    """
    keys = [*by, "column_name"]
    sums_df = _aggregate_normal_scores(
        df.unpivot(list(by), list(columns), "column_name", "value"), keys
    )
    return sums_df.select(*keys, "n", _w_statistic().alias("w")).withColumn(
        "p_value", _p_value(col("w"), col("n"))
    )
