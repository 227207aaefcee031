"""Spending and earning metrics for point transactions. Negative amounts are spent, positive ones earned."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructType

from pollscope.functions import alias_columns

# Predicates selecting the amounts that each metric counts or sums.
_COUNT_CONDITIONS = {
    "point_used_count": "< 0",
    "point_gain_count": "> 0",
    "non_negative_count": ">= 0",
}
_TOTAL_CONDITIONS = {"point_used_total": "< 0", "point_gain_total": "> 0"}


def point_metric_aggs(column: str) -> list[Column]:
    """Aggregate point metrics over transaction rows, with map-side partial aggregation for groups of any size."""
    return alias_columns(
        **{
            name: f"count_if({column} {condition})"
            for name, condition in _COUNT_CONDITIONS.items()
        },
        **{
            name: f"sum(if({column} {condition}, {column}, 0))"
            for name, condition in _TOTAL_CONDITIONS.items()
        },
    )


def point_metrics_from_array(column: str) -> list[Column]:
    """Compute point metrics from each row's array of amounts. Null elements are ignored."""
    return alias_columns(
        **{
            name: f"aggregate({column}, 0L, (n, x) -> if(x {condition}, n + 1, n))"
            for name, condition in _COUNT_CONDITIONS.items()
        },
        **{
            name: f"aggregate({column}, 0L, (n, x) -> if(x {condition}, n + x, n))"
            for name, condition in _TOTAL_CONDITIONS.items()
        },
    )


def mean_spent() -> Column:
    """Compute the mean negative amount from the point metric columns; 0 if nothing was spent."""
    return expr("coalesce(try_divide(point_used_total, point_used_count), 0)")


def flatten_amounts(column: str, data_type: DataType) -> Column:
    """Return the amounts as a flat array, replacing null with an empty array.

    Warehouse exports encode arrays as ``{"list": [{"element": 5}, ...]}``; that struct is unwrapped.
    """
    array_sql = (
        f"{column}.list.element" if isinstance(data_type, StructType) else column
    )
    return expr(f"coalesce({array_sql}, array())")
