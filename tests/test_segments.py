"""Tests for user clustering, using feature spaces rebuilt independently from the reference SQL statements."""

import numpy as np
import pandas as pd
import pytest

from pollscope.plans.inputs import Inputs
from pollscope.segments import active_users, activity_types, engagement, spaces
from pollscope.statements import get_statement
from tests.brute_force import (
    assert_valid_clustering,
    components,
    standardize_matrix,
    median_inertia,
)
from tests.support import run_sql, collect_sorted_tuples


def run_reference_query(name, each_source):
    return (
        run_sql(get_statement(name), each_source)
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )


def to_pandas_by_user(df):
    return df.toPandas().set_index("user_id").sort_index()


def assert_cluster_sizes_descending(labels):
    assert list(np.bincount(labels)) == sorted(np.bincount(labels), reverse=True)


def assert_components(report, features):
    loadings, explained_ratios = components(features.to_numpy())
    actual_loadings = report.pivot(
        index="component", columns="feature", values="loading"
    )[features.columns]
    assert np.allclose(actual_loadings, loadings, atol=1e-9)
    actual_ratios = report.groupby("component")[
        ["explained_ratio", "cumulative_ratio"]
    ].first()
    assert np.allclose(
        actual_ratios, np.column_stack([explained_ratios, explained_ratios.cumsum()])
    )


@pytest.fixture(scope="module")
def active_features(each_source):
    return run_reference_query("segment_features", each_source).pivot(
        columns="feature", values="value"
    )


@pytest.fixture(scope="module")
def ordinary_features(each_source):
    users = run_reference_query("final_users", each_source)[
        ~run_reference_query("activity_outliers", each_source).is_outlier
    ]
    log_features = np.log1p(users[list(activity_types.ACTIVITY_MEASURES)])
    return pd.DataFrame(
        standardize_matrix(log_features.to_numpy()),
        log_features.index,
        log_features.columns,
    )


@pytest.fixture(scope="module")
def attendee_features(each_source):
    users = run_reference_query("final_users", each_source).query(
        "attendance_count > 0 and vote_cnt != 2786 and pending_chat >= 0"
    )
    raw_features = pd.get_dummies(
        users[[*active_users.ATTENDEE_MEASURES, "ban_status"]]
    ).to_numpy(float)
    return pd.DataFrame(standardize_matrix(np.log1p(raw_features)), users.index)


@pytest.fixture(scope="module")
def voter_features(each_source):
    voters = run_reference_query("engagement_stats", each_source).dropna()
    return pd.DataFrame(
        standardize_matrix(voters.to_numpy()), voters.index, voters.columns
    )


def test_user_segments_are_valid_and_consistent_with_profiles(
    spark, each_source, active_features
):
    segments = to_pandas_by_user(active_users.user_segments(spark, each_source))
    scores = active_features.to_numpy() @ components(active_features.to_numpy())[0].T
    assert list(segments.index) == list(active_features.index)
    assert np.allclose(segments[["pc1", "pc2", "pc3"]], scores, atol=1e-8)
    assert_valid_clustering(
        scores, segments.cluster.to_numpy(), 3, segments.silhouette.unique().item()
    )
    assert_cluster_sizes_descending(segments.cluster)

    profiles = (
        active_users.segment_profiles(spark, each_source)
        .toPandas()
        .set_index("cluster")
        .sort_index()
    )
    users_by_cluster = (
        run_reference_query("total_users", each_source)
        .loc[segments.index]
        .groupby(segments.cluster)
    )
    assert list(profiles.user_count) == list(users_by_cluster.size())
    assert np.allclose(profiles.share * profiles.active_users, profiles.user_count)
    assert np.allclose(
        profiles.filter(like="mean_"),
        users_by_cluster[list(active_users.SEGMENT_MEASURES)].mean(),
    )


def test_pca_components_match_eigendecomposition(
    spark, each_source, active_features, ordinary_features
):
    assert_components(
        active_users.segment_components(spark, each_source).toPandas(), active_features
    )
    assert_components(
        activity_types.activity_components(spark, each_source).toPandas(),
        ordinary_features,
    )


@pytest.mark.parametrize(
    "query, features, max_k",
    [
        (active_users.segment_elbow, "active_features", 10),
        (activity_types.activity_elbow, "ordinary_features", 10),
        (engagement.engagement_elbow, "voter_features", 15),
    ],
)
def test_elbow_inertia_is_within_tolerance_of_reference_kmeans(
    request, spark, each_source, query, features, max_k
):
    points = request.getfixturevalue(features).to_numpy()
    actual = collect_sorted_tuples(query(spark, each_source))
    assert [row[:2] for row in actual] == [
        (k, len(points)) for k in range(1, max_k + 1)
    ]
    assert actual[0][2] == pytest.approx((points**2).sum())
    assert all(inertia <= 1.05 * median_inertia(points, k) for k, _, inertia in actual)


def test_attendee_clusters_are_valid_in_full_and_pca_spaces(
    spark, each_source, warehouse, attendee_features
):
    features = attendee_features.to_numpy()
    result_pdf = to_pandas_by_user(
        active_users.attendee_cluster_comparison(spark, each_source, warehouse.root)
    )
    assert list(result_pdf.index) == list(attendee_features.index)
    for space, points in {
        "full": features,
        "reduced": features @ components(features)[0].T,
    }.items():
        labels = result_pdf[f"cluster_{space}"].to_numpy()
        assert_valid_clustering(
            points, labels, 4, result_pdf[f"silhouette_{space}"].unique().item()
        )
        assert_cluster_sizes_descending(labels)
        assert [
            row[1]
            for row in collect_sorted_tuples(
                warehouse.read(f"attendee_clusters_{space}")
            )
        ] == list(np.bincount(labels))


def test_activity_clusters_exclude_outliers(
    spark, each_source, warehouse, ordinary_features
):
    result_pdf = to_pandas_by_user(
        activity_types.activity_clusters(spark, each_source, warehouse.root)
    )
    assert list(result_pdf.index) == list(ordinary_features.index)
    assert_valid_clustering(
        ordinary_features.to_numpy(),
        result_pdf.cluster.to_numpy(),
        6,
        result_pdf.silhouette.unique().item(),
    )
    assert [
        row[1]
        for row in collect_sorted_tuples(warehouse.read("activity_cluster_profiles"))
    ] == list(np.bincount(result_pdf.cluster))


def test_pca_activity_clusters_are_valid_and_consistent_with_coarse_profiles(
    spark, each_source, ordinary_features
):
    result_pdf = to_pandas_by_user(
        activity_types.activity_component_scores(spark, each_source)
    )
    scores = (
        ordinary_features.to_numpy() @ components(ordinary_features.to_numpy())[0].T
    )
    assert list(result_pdf.index) == list(ordinary_features.index)
    assert np.allclose(result_pdf[["pc1", "pc2", "pc3"]], scores, atol=1e-8)
    assert_valid_clustering(
        scores, result_pdf.cluster.to_numpy(), 4, result_pdf.silhouette.unique().item()
    )
    assert_cluster_sizes_descending(result_pdf.cluster)

    profiles = (
        activity_types.coarse_activity_profiles(spark, each_source)
        .toPandas()
        .sort_values("cluster")
    )
    users_by_cluster = (
        run_reference_query("final_users", each_source)
        .loc[result_pdf.index, ordinary_features.columns]
        .groupby(result_pdf.cluster)
    )
    assert list(profiles.user_count) == list(users_by_cluster.size())
    assert np.allclose(profiles.filter(like="mean_"), users_by_cluster.mean())
    assert set(profiles.silhouette) == set(result_pdf.silhouette)


def test_elbow_curves_use_clustering_feature_spaces(
    spark, each_source, ordinary_features, attendee_features
):
    sweeps_by_space = (
        spaces.cluster_space_elbows(spark, each_source)
        .toPandas()
        .sort_values("k")
        .groupby("space")
    )
    expected = {
        "attendee_components": (attendee_features, 9),
        "attendee_features": (attendee_features, 10),
        "ordinary_components": (ordinary_features, 9),
    }
    assert list(sweeps_by_space.groups) == list(expected)
    for space, sweep in sweeps_by_space:
        points, explained_ratios = expected[space][0].to_numpy(), np.nan
        if space.endswith("components"):
            loadings, explained_ratios = components(points)
            points = points @ loadings.T
        assert list(sweep.k) == list(range(1, expected[space][1] + 1)) and set(
            sweep.user_count
        ) == {len(points)}
        assert np.allclose(
            sweep.filter(like="explained_"), explained_ratios, equal_nan=True
        )
        assert sweep.inertia.iloc[0] == pytest.approx((points**2).sum())
        assert all(
            row.inertia <= 1.05 * median_inertia(points, row.k)
            for row in sweep.itertuples()
        )


def test_logged_state_and_outlier_counts_match_reference_sql(spark, each_source):
    state_counts = active_users.log_state_counts(
        active_users.user_activity_split(spark, each_source)
    )
    assert (
        state_counts
        == run_reference_query("user_activity_split", each_source)
        .state.value_counts()
        .to_dict()
    )
    outlier_flags = run_reference_query("activity_outliers", each_source)
    outlier_counts = activity_types.log_outlier_counts(
        activity_types.build_outlier_flags(Inputs(spark, each_source))
    )
    counts_by_measure = (
        outlier_flags.outlier_features.explode()
        .value_counts()
        .reindex(activity_types.ACTIVITY_MEASURES)
        .fillna(0)
    )
    assert outlier_counts == {
        "before": len(outlier_flags),
        "after": (~outlier_flags.is_outlier).sum(),
        **counts_by_measure,
    }


def test_activity_sample_returns_distinct_non_outlier_users(
    spark, each_source, ordinary_features
):
    sample_pdf = activity_types.activity_sample(spark, each_source, size=300).toPandas()
    expected_size = min(300, len(ordinary_features))
    assert sorted(sample_pdf.draw) == list(range(1, expected_size + 1))
    assert len(set(sample_pdf.user_id) & set(ordinary_features.index)) == expected_size
    assert set(sample_pdf.population_count) == {len(ordinary_features)}


def test_slowest_voter_cluster_is_excluded_before_reclustering(
    spark, each_source, warehouse, voter_features
):
    result_pdf = to_pandas_by_user(
        engagement.engagement_clusters(spark, each_source, warehouse.root)
    )
    assert list(result_pdf.index) == list(voter_features.index)
    assert list(result_pdf.new_cluster.isna()) == list(result_pdf.cluster == 3)
    for prefix, k in (("", 4), ("new_", 3)):
        labels = result_pdf[f"{prefix}cluster"].dropna().astype(int)
        voters = voter_features.loc[labels.index]
        silhouette = result_pdf[f"{prefix}silhouette"].unique().item()
        assert_valid_clustering(
            standardize_matrix(voters.to_numpy()), labels.to_numpy(), k, silhouette
        )
        assert voters.avg_response_time.groupby(labels).mean().is_monotonic_increasing
    assert warehouse.read("engagement_cluster_profiles").count() == 4
