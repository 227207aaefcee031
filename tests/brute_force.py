"""In-memory reference implementations of the statistics and k-means, used to validate the distributed versions."""

from statistics import NormalDist

import numpy as np
import pandas as pd


def kruskal_h(groups: list[np.ndarray]) -> float:
    values = np.concatenate(groups)
    n = len(values)
    ranks = np.split(
        pd.Series(values).rank().to_numpy(), np.cumsum([len(g) for g in groups])[:-1]
    )
    tie_counts = np.unique(values, return_counts=True)[1]
    uncorrected_h = 12 / (n * (n + 1)) * sum(
        r.sum() ** 2 / len(r) for r in ranks
    ) - 3 * (n + 1)
    return uncorrected_h / (1 - (tie_counts**3 - tie_counts).sum() / (n**3 - n))


def levene_w(groups: list[np.ndarray]) -> float:
    deviations = [np.abs(group - np.median(group)) for group in groups]
    pooled = np.concatenate(deviations)
    ss_between = sum(len(d) * (d.mean() - pooled.mean()) ** 2 for d in deviations)
    ss_within = sum(((d - d.mean()) ** 2).sum() for d in deviations)
    return ss_between / (len(groups) - 1) / (ss_within / (len(pooled) - len(groups)))


def shapiro_w(values: np.ndarray) -> float:
    """Compute the Shapiro-Wilk W statistic from the full vector of Royston's weights. Requires at least six values."""
    n = len(values)
    scores = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    unit_scores = scores / np.linalg.norm(scores)
    a_n = unit_scores[-1] + np.polyval(
        [-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0], n**-0.5
    )
    a_n_minus_1 = unit_scores[-2] + np.polyval(
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5
    )
    inner_weights = (
        scores[2:-2]
        / np.linalg.norm(scores[2:-2])
        * np.sqrt(1 - 2 * a_n**2 - 2 * a_n_minus_1**2)
    )
    return (
        np.corrcoef(
            [-a_n, -a_n_minus_1, *inner_weights, a_n_minus_1, a_n], np.sort(values)
        )[0, 1]
        ** 2
    )


def standardize_matrix(matrix: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(matrix, axis=0) > 0
    return np.where(
        has_variance,
        (matrix - matrix.mean(axis=0)) / np.where(has_variance, matrix.std(axis=0), 1),
        0,
    )


def components(
    matrix: np.ndarray, n_components: int = 3
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top principal components as rows, along with their explained variance ratios.

    Each component's sign is chosen so that its largest-magnitude entry is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(matrix.T))
    top_components = eigenvectors.T[::-1][:n_components]
    return (
        np.array([v * np.sign(v[np.abs(v).argmax()]) for v in top_components]),
        eigenvalues[::-1][:n_components] / eigenvalues.sum(),
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unique_labels, labels = np.unique(labels, return_inverse=True)
    sizes = np.bincount(labels)
    scores = np.zeros(len(points))
    for index, (point, label) in enumerate(zip(points, labels, strict=True)):
        distance_sums = np.bincount(
            labels, np.linalg.norm(points - point, axis=1), len(unique_labels)
        )
        if sizes[label] > 1:
            a = distance_sums[label] / (sizes[label] - 1)
            b = np.delete(distance_sums / sizes, label).min()
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def median_inertia(points: np.ndarray, k: int) -> float:
    """Return the median inertia of ten independent k-means++ runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = _squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(30):
            labels = _squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(_squared_distances(points, centroids).min(axis=1).sum())
    return float(np.median(inertias))


def assert_valid_clustering(
    points: np.ndarray, labels: np.ndarray, k: int, silhouette: float | None = None
) -> None:
    """Assert non-empty clusters, nearest-centroid assignment, and inertia at most 5% above the k-means++ reference."""
    assert sorted(set(labels)) == list(range(k))
    sq_distances = _squared_distances(
        points, np.array([points[labels == label].mean(axis=0) for label in range(k)])
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        sq_distances[np.arange(len(points)), labels].sum()
        <= 1.05 * median_inertia(points, k) + 1e-9
    )
    if silhouette is not None:
        assert abs(silhouette - silhouettes(points, labels).mean()) < 0.01
