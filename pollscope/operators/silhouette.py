"""Approximate Euclidean silhouette scores over all points, without computing all pairwise distances.

MLlib's evaluator uses squared distances, which gives different scores, and the exact computation is quadratic. Here
one pass summarizes each label's points into a bounded number of small cells, and a second scores every point against
the cells. Points are assigned to cells by their nearest anchor and the order of magnitude of their distance to it, so
outliers do not distort dense cells. The mean distance from a point to a cell is approximated by the root mean square
distance, derived exactly from the cell's centroid and variance. Labels with no more points than anchors are scored
exactly; for larger ones the error in the mean silhouette is up to about 0.01. Large label sets are processed in blocks.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, least, lit

from pollscope.functions import ColumnOrName, alias_columns
from pollscope.functions.numbers import settled
from pollscope.functions.vectors import vector_sum
from pollscope.operators.points import (
    find_nearest_centroids,
    split_row_blocks,
    squared_norms,
    matrix_to_list_array,
    to_matrix,
)
from pollscope.operators.ranking import top_n_per_group
from pollscope.operators.sampling import hash_uniform
from pollscope.session import materialize

ANCHORS_PER_LABEL = 128
# Limits how much is collected and broadcast at a time. Affects the number of passes, not the result.
ANCHORS_PER_BLOCK = 500 * ANCHORS_PER_LABEL

_ROUNDING_TOLERANCE = 1e-14
_SIDES = ["inside", "outside"]

Group = tuple[str, str]


def _iter_group_indices(
    rows: pa.RecordBatch | pa.Table,
) -> Iterable[tuple[Group, np.ndarray]]:
    """Return each (labelling, label) pair with its row indices."""
    return (
        rows.select(["labelling", "label"])
        .to_pandas()
        .groupby(["labelling", "label"])
        .indices.items()
    )


def _to_record_batch(group: Group, num_rows: int, **columns: object) -> pa.RecordBatch:
    return pa.record_batch(
        {"labelling": [group[0]] * num_rows, "label": [group[1]] * num_rows, **columns}
    )


def _sample_anchor_blocks(points: DataFrame) -> Iterator[dict[Group, np.ndarray]]:
    """Sample anchor points from each group and yield them in blocks of complete groups.

    Sampling is weighted, so a heavily duplicated point is almost always selected and gets its own cell.
    """
    sampling_key = hash_uniform("id", seed=0) / col("weight")
    remaining = sampled = top_n_per_group(
        points, ["labelling", "label"], [sampling_key, "id"], ANCHORS_PER_LABEL
    )
    while len(
        anchors := remaining.orderBy("labelling", "label", "rank")
        .limit(ANCHORS_PER_BLOCK + 1)
        .toArrow()
    ):
        block = {
            group: to_matrix(anchors["vector"].take(indices))
            for group, indices in _iter_group_indices(anchors)
        }
        if len(anchors) <= ANCHORS_PER_BLOCK:
            yield block
            return
        last_group = max(block)
        yield {
            group: vectors for group, vectors in block.items() if group != last_group
        }
        remaining = sampled.where(array("labelling", "label") >= lit(list(last_group)))


def _summarize_cells(
    points: DataFrame, anchors: dict[Group, np.ndarray]
) -> dict[Group, tuple[np.ndarray, ...]]:
    """Compute the cell centroids, variances and sizes for each group."""
    width = 2 + next(iter(anchors.values())).shape[1]

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            weights = batch["weight"].to_numpy()
            for group, indices in _iter_group_indices(batch):
                nearest_anchor = find_nearest_centroids(
                    vectors[indices], anchors[group]
                )
                offsets = vectors[indices] - anchors[group][nearest_anchor]
                sq_distances = squared_norms(offsets)
                distance_bucket = (
                    np.frexp(np.maximum(sq_distances, np.finfo(float).tiny))[1] // 3
                )
                cells, cell_indices = np.unique(
                    distance_bucket * ANCHORS_PER_LABEL + nearest_anchor,
                    return_inverse=True,
                )
                sums = np.zeros((len(cells), width))
                terms = np.column_stack([np.ones(len(indices)), sq_distances, offsets])
                np.add.at(sums, cell_indices, terms * weights[indices, None])
                yield _to_record_batch(
                    group, len(cells), cell=cells, sums=matrix_to_list_array(sums)
                )

    table = (
        points.mapInArrow(
            compute_partial_sums,
            "labelling string, label string, cell bigint, sums array<double>",
        )
        .groupBy("labelling", "label", "cell")
        .agg(vector_sum("sums", width).alias("sums"))
        .toArrow()
        .sort_by("cell")
    )
    cell_sums = to_matrix(table["sums"])
    anchor_indices = table["cell"].to_numpy() % ANCHORS_PER_LABEL
    summaries = {}
    for group, indices in _iter_group_indices(table):
        sizes = cell_sums[indices, 0]
        mean_sq_distance = cell_sums[indices, 1] / sizes
        mean_offset = cell_sums[indices, 2:] / sizes[:, None]
        centroids = anchors[group][anchor_indices[indices]] + mean_offset
        summaries[group] = (
            centroids,
            mean_sq_distance - squared_norms(mean_offset),
            sizes,
        )
    return summaries


def _distance_sums(
    vectors: np.ndarray, centroids: np.ndarray, variances: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Estimate the sum of distances from each vector to all points in the cells."""
    mean_sq_norms = squared_norms(centroids) + variances
    sums = []
    for block in split_row_blocks(vectors, centroids):
        sq_distances = block @ (-2 * centroids.T)
        # Compensate for floating-point error so that identical points have a distance of exactly 0.
        sq_distances += (1 - _ROUNDING_TOLERANCE) * squared_norms(block)[:, None]
        sq_distances += mean_sq_norms
        sums.append(
            np.sqrt(np.maximum(sq_distances, 0.0, out=sq_distances), out=sq_distances)
            @ sizes
        )
    return np.concatenate(sums)


def _mean_distances(cells: Broadcast) -> Column:
    """Compute each point's mean intra-cluster (``inside``) and nearest-cluster (``outside``) distance.

    Either is null if the cells contain no points to compare against.
    """

    def compute_distances(
        labellings: pa.Array, labels: pa.Array, vector_array: pa.Array
    ) -> pa.Array:
        vectors, (inside, outside) = to_matrix(vector_array), np.full(
            (2, len(vector_array)), np.inf
        )
        for own_group, indices in _iter_group_indices(
            pa.table({"labelling": labellings, "label": labels})
        ):
            group_vectors = vectors[indices]
            for group, summary in cells.value.items():
                if group[0] == own_group[0] and (
                    num_others := summary[-1].sum() - (group == own_group)
                ):
                    min_distances = inside if group == own_group else outside
                    min_distances[indices] = np.minimum(
                        min_distances[indices],
                        _distance_sums(group_vectors, *summary) / num_others,
                    )
        distance_arrays = [
            pa.array(means, mask=np.isinf(means)) for means in (inside, outside)
        ]
        return pa.StructArray.from_arrays(distance_arrays, _SIDES)

    return arrow_udf(compute_distances, "inside double, outside double")(
        "labelling", "label", "vector"
    )


def label_silhouettes(
    points: DataFrame, labellings: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return the ``size`` and mean ``silhouette`` for each ``labelling`` and ``label`` (both strings).

    ``points`` has columns ``id``, ``vector`` and ``weight`` (the occurrence count). All labellings share the same
    passes, and each ignores points with a null label. Singleton clusters score 0; a labelling with only one label
    scores null.
    """
    labelled = materialize(
        points.select("id", "weight", "vector", *alias_columns(**labellings))
    )
    unpivoted = labelled.unpivot(
        ["id", "weight", "vector"], list(labellings), "labelling", "label"
    )
    unpivoted = unpivoted.withColumn("label", expr("string(label)")).where(
        "label IS NOT NULL"
    )
    distances = unpivoted.withColumns(dict.fromkeys(_SIDES, lit(None).cast("double")))
    for block_index, anchors in enumerate(_sample_anchor_blocks(unpivoted)):
        in_block = array("labelling", "label").between(
            lit(list(min(anchors))), lit(list(max(anchors)))
        )
        cells = points.sparkSession.sparkContext.broadcast(
            _summarize_cells(unpivoted.where(in_block), anchors)
        )
        distances = (materialize(distances) if block_index else distances).withColumn(
            "means", _mean_distances(cells)
        )
        distances = distances.withColumns(
            {side: least(side, f"means.{side}") for side in _SIDES}
        ).drop("means")

    score = "nvl2(outside, coalesce(try_divide(outside - inside, greatest(inside, outside)), 0), NULL)"
    aggs = alias_columns(
        size="sum(weight)", silhouette=f"sum(weight * {score}) / sum(weight)"
    )
    return distances.groupBy("labelling", "label").agg(*aggs)


def mean_silhouettes(
    points: DataFrame, labellings: Mapping[str, ColumnOrName]
) -> dict[str, float | None]:
    """Return the mean silhouette score over all points for each labelling."""
    per_label = label_silhouettes(points, labellings)
    overall = per_label.groupBy("labelling").agg(
        expr("sum(size * silhouette) / sum(size)")
    )
    return {
        labelling: None if mean is None else settled(mean)
        for labelling, mean in overall.collect()
    }
