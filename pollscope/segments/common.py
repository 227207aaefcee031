"""Shared helpers for user clustering."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, map_from_arrays

from pollscope.functions import alias_columns
from pollscope.operators.features import StandardizedFeatures, fit_pca
from pollscope.operators.kmeans import Clustering, fit_kmeans
from pollscope.operators.points import build_point_set
from pollscope.operators.silhouette import mean_silhouettes
from pollscope.session import create_local_dataframe

COMPONENTS = 3


def reduced(features: StandardizedFeatures) -> DataFrame:
    """Project users onto the first three principal components, storing the scores in ``vector``."""
    return fit_pca(features, COMPONENTS).project(features.rows)


def cluster_users(users: DataFrame, k: int, seed: int) -> tuple[Clustering, float]:
    """Fit k-means on the ``vector`` column and return the model and its mean silhouette score."""
    points = build_point_set(users, "user_id")
    model = fit_kmeans(points, [k], seed)[k]
    return model, mean_silhouettes(points.rows, {"cluster": model.label()})["cluster"]


def cluster_on_components(
    features: StandardizedFeatures, k: int, seed: int
) -> DataFrame:
    """Cluster users on the first three principal components, adding scores, ``cluster`` and mean ``silhouette``."""
    scores = reduced(features)
    model, silhouette = cluster_users(scores, k, seed)
    components = {f"pc{index + 1}": f"vector[{index}]" for index in range(COMPONENTS)}
    output_columns = alias_columns(
        **components, cluster=model.label(), silhouette=lit(silhouette)
    )
    return scores.select("*", *output_columns).drop("vector")


def build_elbow_curve(
    users: DataFrame, k_values: Iterable[int], seed: int
) -> DataFrame:
    """Return ``k``, ``user_count`` and ``inertia`` for each k, skipping any k above the number of distinct vectors."""
    points = build_point_set(users, "user_id")
    models = fit_kmeans(points, [k for k in k_values if k <= points.distinct], seed)
    rows = [(k, points.size, model.inertia) for k, model in models.items()]
    return create_local_dataframe(
        users.sparkSession, rows, "k int, user_count bigint, inertia double"
    )


def profile_clusters(
    users: DataFrame, cluster_column: str, measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``user_count``, the mean of each measure and any extra aggregates per cluster."""
    means = {f"mean_{measure}": f"avg({measure})" for measure in measures}
    return users.groupBy(cluster_column).agg(
        *alias_columns(user_count="count(*)", **means), *extra_aggs
    )


def mean_features(
    features: StandardizedFeatures, vector_column: str = "vector"
) -> Column:
    """Return an aggregate expression that maps each standardised feature's name to its mean."""
    means = ", ".join(
        f"avg({vector_column}[{index}])" for index in range(len(features.names))
    )
    return map_from_arrays(lit(features.names), expr(f"array({means})")).alias(
        "mean_features"
    )


def build_component_report(
    features: StandardizedFeatures, num_components: int
) -> DataFrame:
    """Fit PCA and return loadings and explained variance ratios, one row per component and feature."""
    pca = fit_pca(features, num_components)
    cumulative = list(accumulate(pca.explained))
    rows = [
        (index + 1, feature, loading, pca.explained[index], cumulative[index])
        for index, loadings in enumerate(pca.loadings)
        for feature, loading in zip(features.names, loadings, strict=True)
    ]
    schema = "component int, feature string, loading double, explained_ratio double, cumulative_ratio double"
    return create_local_dataframe(features.rows.sparkSession, rows, schema)
