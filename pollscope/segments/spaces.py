"""Elbow curves for choosing the number of user clusters in each feature space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pollscope.operators.features import StandardizedFeatures, fit_pca
from pollscope.operators.joins import union_all
from pollscope.plans.inputs import Inputs
from pollscope.segments.active_users import SEED, attendee_features
from pollscope.segments.activity_types import ordinary_features
from pollscope.segments.common import COMPONENTS, build_elbow_curve
from pollscope.session import call_concurrently


def _sweep_cluster_counts(
    space: str, features: StandardizedFeatures, max_k: int, on_components: bool
) -> DataFrame:
    users, explained = features.rows, [None] * COMPONENTS
    if on_components and features.covariance.any():
        pca = fit_pca(features, COMPONENTS)
        users, explained = pca.project(users), pca.explained
    ratios = [
        lit(ratio).cast("double").alias(f"explained_{index}")
        for index, ratio in enumerate(explained, 1)
    ]
    curve = build_elbow_curve(users, range(1, max_k + 1), SEED)
    return curve.select(
        lit(space).alias("space"), "k", "user_count", *ratios, "inertia"
    )


def cluster_space_elbows(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report elbow curves and PCA explained variance for non-outlier users and attendees."""
    inputs = Inputs(spark, source_dir, target)
    inliers, attendees = call_concurrently(
        spark, lambda: ordinary_features(inputs), lambda: attendee_features(inputs)
    )
    curves = call_concurrently(
        spark,
        lambda: _sweep_cluster_counts(
            "ordinary_components", inliers, max_k=9, on_components=True
        ),
        lambda: _sweep_cluster_counts(
            "attendee_features", attendees, max_k=10, on_components=False
        ),
        lambda: _sweep_cluster_counts(
            "attendee_components", attendees, max_k=9, on_components=True
        ),
    )
    return union_all(curves)
