"""Compare k-means, silhouette scores and feature preparation with brute-force references on adversarial inputs."""

import tracemalloc

import numpy as np
import pytest

from pollscope.operators import kmeans, silhouette
from pollscope.operators.features import fit_pca, standardize
from pollscope.operators.kmeans import fit_kmeans
from pollscope.operators.points import find_nearest_centroids, build_point_set
from pollscope.operators.silhouette import label_silhouettes, mean_silhouettes
from pollscope.session import create_local_dataframe
from tests import brute_force
from tests.support import collect_sorted_tuples


def make_points_df(spark, points, labels=None):
    labels = [0] * len(points) if labels is None else labels
    rows = [
        (index, 1, list(point), label)
        for index, (point, label) in enumerate(zip(points, labels, strict=True))
    ]
    return create_local_dataframe(
        spark, rows, "id bigint, weight bigint, vector array<double>, kind bigint"
    )


def predict_labels(df, clustering):
    return np.array(
        [
            label
            for _, label in collect_sorted_tuples(df.select("id", clustering.label()))
        ]
    )


def test_kmeans_finds_small_outlier_cluster_despite_heavily_duplicated_point(spark):
    rng = np.random.default_rng(4)
    inliers = rng.normal(size=(20_000, 3))
    points = np.vstack(
        [inliers, np.ones((len(inliers) // 2, 3)), rng.normal(400, 1, size=(2, 3))]
    )
    df = make_points_df(spark, points)
    models = fit_kmeans(build_point_set(df, "id"), [1, 2, 5], seed=1)
    assert models[1].inertia == pytest.approx(points.var(axis=0).sum() * len(points))
    assert list(models[2].sizes) == [len(points) - 2, 2]
    brute_force.assert_valid_clustering(points, predict_labels(df, models[5]), 5)

    repartitioned_models = fit_kmeans(
        build_point_set(df.repartition(7), "id"), [5], seed=1
    )
    assert np.array_equal(
        predict_labels(df, repartitioned_models[5]), predict_labels(df, models[5])
    )


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="still moving"):
        fit_kmeans(
            build_point_set(
                make_points_df(spark, np.random.default_rng(0).normal(size=(3_000, 6))),
                "id",
            ),
            [4],
            seed=0,
        )


def test_kmeans_orders_clusters_by_size_then_lowest_id_and_requires_k_distinct_points(
    spark,
):
    df = make_points_df(spark, [[9.0], [5.0], [0.0], [-0.0], [0.0], [5.0], [9.0]])
    points = build_point_set(df, "id")
    assert list(predict_labels(df, fit_kmeans(points, [3], seed=0)[3])) == [
        1,
        2,
        0,
        0,
        0,
        2,
        1,
    ]
    with pytest.raises(ValueError, match="there are 3"):
        fit_kmeans(points, [4], seed=0)


@pytest.mark.parametrize(
    "shape", ["line", "lattice", "wide", "heavy tails", "unrelated labels"]
)
def test_silhouette_approximates_brute_force(spark, shape):
    rng = np.random.default_rng(5)
    labels = rng.choice(4, size=4000, p=[0.6, 0.3, 0.095, 0.005])
    points = {
        "line": rng.normal(labels[:, None], 1),
        "lattice": rng.poisson(1 + labels[:, None], size=(4000, 6)).astype(float),
        "wide": rng.normal(size=(4, 32))[labels] + rng.normal(size=(4000, 32)),
        "heavy tails": (3 * np.eye(8)[labels] + rng.normal(size=(4000, 8)))
        * rng.lognormal(0, 2, size=(4000, 1)),
        "unrelated labels": rng.normal(size=(4000, 10)),
    }[shape]
    exact_scores = brute_force.silhouettes(points, labels)
    actual = collect_sorted_tuples(
        label_silhouettes(make_points_df(spark, points, labels), {"given": "kind"}),
        "label",
        "size",
        "silhouette",
    )
    expected = [
        (
            str(k),
            (labels == k).sum(),
            pytest.approx(exact_scores[labels == k].mean(), abs=0.01),
        )
        for k in range(4)
    ]
    assert actual == expected


def test_silhouette_is_accurate_with_heavily_duplicated_point(spark):
    distinct_points = np.random.default_rng(7).normal(size=(3000, 8))
    points = np.vstack([distinct_points, np.full((1500, 8), 0.5)])
    actual = mean_silhouettes(
        build_point_set(make_points_df(spark, points), "id").rows,
        {"side": "vector[0] > 0"},
    )
    assert actual["side"] == pytest.approx(
        brute_force.silhouettes(points, points[:, 0] > 0).mean(), abs=0.003
    )


def test_silhouette_processes_many_labels_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "ANCHORS_PER_BLOCK", silhouette.ANCHORS_PER_LABEL)
    rng = np.random.default_rng(6)
    labels = np.append(rng.integers(30, size=299), 30)
    points = rng.normal(labels[:, None], 1, size=(300, 2))
    exact_scores = brute_force.silhouettes(points, labels)
    actual = dict(
        collect_sorted_tuples(
            label_silhouettes(make_points_df(spark, points, labels), {"given": "kind"}),
            "label",
            "silhouette",
        )
    )
    assert actual == pytest.approx(
        {str(k): exact_scores[labels == k].mean() for k in range(31)}, abs=1e-6
    )


def test_silhouette_handles_singleton_clusters_identical_points_and_single_label(spark):
    df = make_points_df(spark, [[0.1, 0.7]] * 4 + [[3.0, 4.0]], [0, 0, 1, 1, 2])
    actual = collect_sorted_tuples(
        label_silhouettes(df, {"given": "kind", "single": "if(kind < 2, 0, NULL)"})
    )
    assert actual == [
        ("given", "0", 2, 0),
        ("given", "1", 2, 0),
        ("given", "2", 1, 0),
        ("single", "0", 4, None),
    ]
    assert label_silhouettes(df.filter("id < 0"), {"given": "kind"}).count() == 0


def test_one_hot_encoding_is_case_sensitive_and_constant_features_become_zero(spark):
    df = create_local_dataframe(
        spark,
        [(0, "n"), (1, "N"), (2, "it's `a`.b"), (3, None)],
        "id int, state string",
    )
    features = standardize(df, {"constant": "0.1"}, log=True, indicators_of="state")
    assert features.names == ["constant", "state_N", "state_it's `a`.b", "state_n"]
    expected = brute_force.standardize_matrix(
        np.array([[0, 0, 0, 1], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0]])
    )
    assert np.allclose(
        [vector for _, vector in collect_sorted_tuples(features.rows, "id", "vector")],
        expected,
    )
    with pytest.raises(ValueError, match="constant"):
        fit_pca(standardize(df, {"constant": "0.1"}), 1)


def test_standardize_pca_and_kmeans_handle_high_cardinality_category(spark):
    rng = np.random.default_rng(8)
    levels = np.concatenate([np.arange(300), rng.zipf(1.5, 900) % 300])
    measures = rng.poisson(1 + levels[:, None] % [7, 3, 11])
    rows = zip(
        range(1_200),
        *measures.T.tolist(),
        (f"s{level:03d}" for level in levels),
        strict=True,
    )
    df = create_local_dataframe(
        spark, rows, "id int, a int, b int, c int, state string"
    )
    features = standardize(
        df, {name: name for name in "abc"}, log=True, indicators_of="state"
    )
    expected = brute_force.standardize_matrix(
        np.log1p(np.hstack([measures, np.eye(300)[levels]]))
    )
    assert np.allclose(
        [vector for _, vector in collect_sorted_tuples(features.rows, "id", "vector")],
        expected,
    )
    assert np.allclose(
        fit_pca(features, 3).loadings, brute_force.components(expected)[0], atol=1e-9
    )
    models = fit_kmeans(build_point_set(features.rows, "id"), [1, 3], seed=0)
    assert models[3].inertia < models[1].inertia == pytest.approx(303 * 1_200)


def test_pca_sign_ties_break_by_feature_name(spark):
    features = standardize(spark.range(10), {"up": "id", "down": "-id"})
    assert fit_pca(features, 1).loadings == [pytest.approx([-(0.5**0.5), 0.5**0.5])]


def test_find_nearest_centroids_avoids_full_distance_matrix():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(10_000, 3))
    centroids = rng.normal(size=(2_000, 3))
    tracemalloc.start()
    try:
        actual = find_nearest_centroids(vectors, centroids)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 16 * 2**20
    assert list(actual) == [
        ((centroids - vector) ** 2).sum(axis=1).argmin() for vector in vectors
    ]
    assert len(find_nearest_centroids(vectors[:0], centroids)) == 0
