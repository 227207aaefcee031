"""Tail probabilities and quantiles, from the special functions of Commons Math, which ships with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, when


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = java_method(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *double_args
    )
    return when(sum(double_args).isNotNull(), result.cast("double"))


def chi_squared_sf(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared survival function, ``P(X > statistic)``."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def f_sf(statistic: Column, numerator_dof: Column, denominator_dof: Column) -> Column:
    """Return the F-distribution survival function, ``P(X > statistic)``."""
    x = denominator_dof / (denominator_dof + numerator_dof * statistic)
    return _call_special_function(
        "Beta", "regularizedBeta", x, denominator_dof / 2, numerator_dof / 2
    )


def normal_sf(z: Column) -> Column:
    """Return the standard normal survival function, ``P(Z > z)``."""
    return _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) at ``probability``."""
    return _call_special_function("Erf", "erfInv", 2 * probability - 1) * math.sqrt(2)
