"""Numeric helpers for ratios, correlation and linear regression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    isnotnull,
    lit,
    regr_count,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    when,
)

from pollscope.functions import ColumnOrName, as_column, alias_columns


def percentage(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int | None = None
) -> Column:
    """Return a percentage, rounded half to even if ``decimals`` is set; null unless ``denominator`` is positive."""
    denominator = as_column(denominator)
    percent = when(denominator > 0, as_column(numerator) * 100.0 / denominator)
    return percent if decimals is None else bround(percent, decimals)


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def _has_variance(column: Column, other: Column) -> Column:
    """Check whether ``column`` varies where ``other`` is non-null. A constant's computed variance is not always 0."""
    paired = when(isnotnull(other), column)
    return F.min(paired) < F.max(paired)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation over rows where both values are non-null.

    The result is null if either variable is constant, where the built-in ``corr`` would divide by zero.
    """
    x, y = as_column(x), as_column(y)
    return when(
        _has_variance(x, y) & _has_variance(y, x),
        regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)),
    )


def linear_regression_aggs(x: ColumnOrName, y: ColumnOrName) -> list[Column]:
    """Return ``n``, ``correlation``, ``slope`` and ``intercept`` aggregates for a least-squares fit of y on x."""
    x, y = as_column(x), as_column(y)
    x_has_variance = _has_variance(x, y)
    return alias_columns(
        n=regr_count(y, x),
        correlation=correlation(x, y),
        slope=when(x_has_variance, regr_slope(y, x)),
        intercept=when(x_has_variance, regr_intercept(y, x)),
    )


def settled(statistic: float) -> float:
    """Round a fitted statistic to 12 significant digits to remove floating-point noise caused by summation order."""
    return float(f"{statistic:.12g}")
