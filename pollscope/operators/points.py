"""Weighted point sets and NumPy helpers for processing Arrow batches on executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pollscope.functions import alias_columns
from pollscope.session import materialize, small_shuffle_partitions

_MAX_DISTANCES_PER_BLOCK = 250_000


@dataclass(frozen=True)
class PointSet:
    """The distinct vectors of a table, checkpointed for repeated passes.

    ``rows`` holds each ``vector`` with its occurrence count as ``weight`` and its minimum ``id``. ``size`` and
    ``mean`` include duplicates.
    """

    rows: DataFrame
    distinct: int
    size: int
    mean: np.ndarray


def build_point_set(df: DataFrame, id_column: str) -> PointSet:
    """Deduplicate vectors into weighted points, partitioned across all cores.

    Features based on activity counts produce many duplicate vectors.
    """
    deduplicated_df = df.groupBy("vector").agg(
        *alias_columns(id=f"min({id_column})", weight="count(*)")
    )
    with small_shuffle_partitions(df.sparkSession):
        points_df = materialize(deduplicated_df.sortWithinPartitions("id"))
    agg_exprs = alias_columns(
        distinct="count(*)", size="sum(weight)", mean="sum(weight * x) / sum(weight)"
    )
    coordinates_df = points_df.selectExpr("weight", "posexplode(vector) AS (axis, x)")
    axis_stats = sorted(coordinates_df.groupBy("axis").agg(*agg_exprs).collect())
    if not axis_stats:
        return PointSet(points_df, 0, 0, np.zeros(0))
    if axis_stats[0].size != axis_stats[-1].size:
        raise ValueError("The vectors differ in length.")
    return PointSet(
        points_df,
        axis_stats[0].distinct,
        axis_stats[0].size,
        np.array([row.mean for row in axis_stats]),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def split_row_blocks(vectors: np.ndarray, centroids: np.ndarray) -> list[np.ndarray]:
    """Split vectors into consecutive blocks whose distance matrices to the centroids take a few megabytes each."""
    return np.array_split(
        vectors, len(vectors) * len(centroids) // _MAX_DISTANCES_PER_BLOCK + 1
    )


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    half_squared_norms = squared_norms(centroids) / 2
    return np.concatenate(
        [
            (half_squared_norms - block @ centroids.T).argmin(axis=1)
            for block in split_row_blocks(vectors, centroids)
        ]
    )
