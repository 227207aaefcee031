"""Euclidean k-means for multiple values of k at once.

MLlib's ``KMeans`` scans the data once per iteration, k and restart, and its initialisation depends on how the data is
partitioned. Here each pass over the data updates every k and restart together. Initial centroids come from k-means||
(Bahmani et al., 2012), which samples and weights candidates using the full dataset. Restarts are ranked by their
inertia over all points.
"""

from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    col,
    desc,
    struct,
    transform,
)

from pollscope.functions import alias_columns
from pollscope.functions.numbers import settled
from pollscope.functions.vectors import array_literal, squared_distance, vector_sum
from pollscope.operators.points import (
    PointSet,
    find_nearest_centroids,
    squared_norms,
    matrix_to_list_array,
    to_matrix,
)
from pollscope.operators.sampling import hash_uniform

INIT_STEPS = 2
CANDIDATES_PER_CLUSTER = 64
NUM_RESTARTS = 6
MAX_PASSES = 300
# A run has converged when at most this fraction of points is closer to another cluster's mean than to its own.
REASSIGNMENT_TOLERANCE = 0.01

# After this many full iterations, only the best restart for each k continues.
_RESTART_SELECTION_ITERATIONS = 3


@dataclass(frozen=True)
class Clustering:
    """A nearest-centroid clustering, with each cluster's mean, size and minimum id."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    first_ids: np.ndarray
    inertia: float

    def renumbered(self, order: Sequence[int]) -> "Clustering":
        """Return a copy with the clusters relabelled in the given order."""
        per_cluster = (self.centres, self.means, self.sizes, self.first_ids)
        return Clustering(*[values[order] for values in per_cluster], self.inertia)

    def label(self, vector: str = "vector") -> Column:
        """Return a column with the index of the centroid nearest to ``vector``."""
        centroids = array_literal(self.centres.tolist(), "array<double>")

        def compute_distances(point: Column) -> Column:
            return transform(
                centroids,
                lambda centroid, index: struct(
                    squared_distance(point, centroid), index.alias("at")
                ),
            )

        # Bind the vector to a lambda argument so it is evaluated once rather than once per centroid.
        return array_min(transform(array(vector), compute_distances)[0])["at"]


def _weighted_sums(
    values: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    flat_indices = labels[:, None] * values.shape[1] + np.arange(values.shape[1])
    return np.bincount(
        flat_indices.ravel(), (values * weights[:, None]).ravel(), k * values.shape[1]
    ).reshape(k, -1)


class _ClusterStats(NamedTuple):
    """Per-cluster size, sum of squared errors, count of newly assigned points, vector sum and minimum id."""

    sizes: np.ndarray
    errors: np.ndarray
    moved: np.ndarray
    sums: np.ndarray
    first_ids: np.ndarray


def _compute_cluster_stats(
    points: PointSet,
    centroids: Mapping[Hashable, np.ndarray],
    previous_centroids: Mapping[Hashable, np.ndarray],
) -> dict[Hashable, _ClusterStats]:
    """Compute cluster statistics for all runs in one pass, counting reassignments since ``previous_centroids``."""
    runs = [
        (current, previous_centroids.get(run)) for run, current in centroids.items()
    ]

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            weights = batch["weight"].to_numpy()
            ids = batch["id"].to_numpy()
            sums, min_ids = [], []
            for current, previous in runs:
                labels = find_nearest_centroids(vectors, current)
                is_reassigned = labels != (
                    labels
                    if previous is None
                    else find_nearest_centroids(vectors, previous)
                )
                terms = np.column_stack(
                    [
                        np.ones(len(ids)),
                        squared_norms(vectors - current[labels]),
                        is_reassigned,
                        vectors,
                    ]
                )
                sums.append(_weighted_sums(terms, weights, labels, len(current)))
                min_ids.append(np.full(len(current), np.iinfo(np.int64).max))
                np.minimum.at(min_ids[-1], labels, ids)
            sums = np.vstack(sums)
            min_ids = np.concatenate(min_ids)
            yield pa.record_batch(
                {
                    "centre": np.arange(len(sums)),
                    "first_id": min_ids,
                    "sums": matrix_to_list_array(sums),
                }
            )

    totals = (
        points.rows.mapInArrow(
            compute_partial_sums, "centre bigint, first_id bigint, sums array<double>"
        )
        .groupBy("centre")
        .agg(
            *alias_columns(
                first_id="min(first_id)", sums=vector_sum("sums", 3 + len(points.mean))
            )
        )
        .collect()
    )
    _, min_ids, sums = map(np.array, zip(*sorted(totals), strict=True))
    split_indices = np.cumsum([len(current) for current, _ in runs])[:-1]
    run_totals = zip(
        centroids,
        np.split(sums, split_indices),
        np.split(min_ids, split_indices),
        strict=True,
    )
    return {
        run: _ClusterStats(*run_sums[:, :3].T, run_sums[:, 3:], ids)
        for run, run_sums, ids in run_totals
    }


def _sample_candidates(
    points: PointSet, chosen: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Sample points in proportion to their weight times their squared distance to the nearest ``chosen`` centroid."""

    def compute_squared_errors(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        return pa.array(
            squared_norms(matrix - chosen[find_nearest_centroids(matrix, chosen)])
        )

    priority = (
        col("weight")
        * arrow_udf(compute_squared_errors, "double")("vector")
        / hash_uniform("id", seed)
    )
    sampled_rows = (
        points.rows.withColumn("priority", priority)
        .orderBy(desc("priority"), "id")
        .take(count)
    )
    return np.array([row.vector for row in sampled_rows])


@dataclass(frozen=True)
class _Cells:
    """A weighted summary of the dataset: the mean and size of each candidate centroid's Voronoi cell."""

    vectors: np.ndarray
    weights: np.ndarray

    @classmethod
    def gather(cls, points: PointSet, k: int, seed: int) -> "_Cells":
        """Summarise the points as at least ``k`` cells, provided there are that many distinct points."""
        candidates = points.mean[None]
        for step in range(INIT_STEPS):
            candidates = np.vstack(
                [
                    candidates,
                    _sample_candidates(
                        points, candidates, CANDIDATES_PER_CLUSTER * k, seed + step
                    ),
                ]
            )
        stats = _compute_cluster_stats(
            points, {"cells": np.unique(candidates[1:], axis=0)}, {}
        )["cells"]
        non_empty = stats.sizes > 0
        return cls(
            stats.sums[non_empty] / stats.sizes[non_empty, None], stats.sizes[non_empty]
        )

    def errors(self, centroids: np.ndarray) -> np.ndarray:
        """Return each cell's weighted squared distance to its nearest centroid."""
        return self.weights * squared_norms(
            self.vectors - centroids[find_nearest_centroids(self.vectors, centroids)]
        )

    def means(self, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute cluster means, reinitialising each empty cluster at the cell with the largest weighted error."""
        non_empty = sizes > 0
        means = sums / np.where(non_empty, sizes, 1.0)[:, None]
        for cluster in np.flatnonzero(~non_empty):
            means[cluster] = self.vectors[self.errors(means[non_empty]).argmax()]
            non_empty[cluster] = True
        return means

    def _spread_out(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Initialise centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

        Each step samples a few candidates and keeps the one that minimises the total error.
        """
        chosen = [rng.choice(len(self.vectors), p=self.weights / self.weights.sum())]
        errors = self.errors(self.vectors[chosen])
        while len(chosen) < k:
            candidates = rng.choice(len(errors), size=4, p=errors / errors.sum())
            distances = [
                squared_norms(self.vectors - self.vectors[candidate])
                for candidate in candidates
            ]
            errors_by_candidate = [
                np.minimum(errors, self.weights * distance) for distance in distances
            ]
            best = np.argmin(
                [candidate_errors.sum() for candidate_errors in errors_by_candidate]
            )
            chosen.append(candidates[best])
            errors = errors_by_candidate[best]
        return self.vectors[chosen]

    def _settle(self, centroids: np.ndarray) -> np.ndarray:
        k, previous_labels = len(centroids), -1
        for _ in range(MAX_PASSES):
            labels = find_nearest_centroids(self.vectors, centroids)
            if (
                np.average(labels != previous_labels, weights=self.weights)
                <= REASSIGNMENT_TOLERANCE / 4
            ):
                break
            sizes = np.bincount(labels, self.weights, k)
            centroids = self.means(
                _weighted_sums(self.vectors, self.weights, labels, k), sizes
            )
            previous_labels = labels
        return centroids

    def starts(self, k: int, seed: int) -> list[np.ndarray]:
        """Return initial centroid sets from independent k-means runs on the cells, deduplicated by inertia."""
        rng = np.random.default_rng([seed, k])
        centroid_sets = [
            self._settle(self._spread_out(k, rng)) for _ in range(NUM_RESTARTS)
        ]
        return list(
            {
                f"{self.errors(centroids).sum():.9g}": centroids
                for centroids in centroid_sets
            }.values()
        )


def fit_kmeans(
    points: PointSet, k_values: Iterable[int], seed: int
) -> dict[int, Clustering]:
    """Fit k-means on all points for each k. Clusters are numbered from 0 by descending size, then by minimum id."""
    k_values = list(k_values)
    if not k_values:
        return {}
    if points.distinct < max(k_values):
        raise ValueError(
            f"{max(k_values)} clusters need as many distinct points, but there are {points.distinct}."
        )
    cells = _Cells.gather(points, max(k_values), seed)
    centroids = {
        (k, restart): initial
        for k in k_values
        for restart, initial in enumerate(cells.starts(k, seed))
    }
    previous_centroids, fitted = {}, {}

    def select_best_runs() -> list[tuple[int, int]]:
        return [
            min(
                (run for run in fitted if run[0] == k),
                key=lambda run: fitted[run].inertia,
            )
            for k in k_values
        ]

    for iteration in range(1, MAX_PASSES + 1):
        unconverged = {}
        for run, stats in _compute_cluster_stats(
            points, centroids, previous_centroids
        ).items():
            # Each pass checks the previous clustering for convergence, unless it still used the initial centroids.
            if (
                iteration > 2
                and fitted[run].sizes.all()
                and stats.moved.sum() <= REASSIGNMENT_TOLERANCE * points.size
            ):
                continue
            means, inertia = cells.means(stats.sums, stats.sizes), settled(
                stats.errors.sum()
            )
            fitted[run] = Clustering(
                centroids[run], means, stats.sizes, stats.first_ids, inertia
            )
            if (
                stats.sizes @ squared_norms(means - centroids[run]) > 1e-18 * inertia
                or not stats.sizes.all()
            ):
                unconverged[run] = means
        if iteration >= _RESTART_SELECTION_ITERATIONS:
            fitted = {run: fitted[run] for run in select_best_runs()}
        centroids, previous_centroids = {
            run: means for run, means in unconverged.items() if run in fitted
        }, centroids
        if not centroids:
            best = {k: fitted[k, restart] for k, restart in select_best_runs()}
            return {
                k: clustering.renumbered(
                    np.lexsort((clustering.first_ids, -clustering.sizes))
                )
                for k, clustering in best.items()
            }
    raise RuntimeError(
        f"k-means is still moving after {MAX_PASSES} passes for k in {[k for k, _ in centroids]}."
    )
