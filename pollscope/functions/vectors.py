"""Double-precision vector arithmetic on numeric array columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    expr,
    forall,
    from_json,
    lit,
    sqrt,
    zip_with,
)

from pollscope.functions import ColumnOrName


def array_literal(values: Iterable[object], element_type: str = "double") -> Column:
    """Build a constant array from a single JSON literal, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two vectors of equal length."""
    return _array_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the squared Euclidean distance between two vectors of equal length."""
    return _array_sum(zip_with(left, right, lambda a, b: (a.cast("double") - b) ** 2))


def norm(vector: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(dot(vector, vector))


def is_valid_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Check that a vector has exactly ``dimensions`` elements, all finite. Never returns null."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce((array_size(vector) == dimensions) & all_finite, lit(False))


def vector_sum(vector: str, dimensions: int) -> Column:
    """Return the element-wise sum of the vectors in a group."""
    return expr(
        f"array({', '.join(f'sum({vector}[{index}])' for index in range(dimensions))})"
    )
