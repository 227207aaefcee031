"""Cluster the users in ``final_users`` into activity types after removing outliers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pollscope.operators.features import StandardizedFeatures, standardize
from pollscope.operators.sampling import sample_per_group
from pollscope.plans.inputs import Inputs
from pollscope.segments.common import (
    COMPONENTS,
    profile_clusters,
    cluster_users,
    build_component_report,
    build_elbow_curve,
    mean_features,
    cluster_on_components,
)
from pollscope.session import materialize

log = logging.getLogger(__name__)

SEED = 123
ACTIVITY_TYPES = 6
COARSE_GROUPS = 4
ACTIVITY_MEASURES = (
    "attendance_count",
    "friend_count",
    "vote_cnt",
    "event_cnt",
    "buy_cnt",
    "chosen_cnt",
    "pointuse_cnt",
)
OUTLIER_Z = 5
# Prevents floating-point error from flagging a z-score that is exactly at the threshold.
_Z_TOLERANCE = 1e-10


def _features(users: DataFrame) -> StandardizedFeatures:
    return standardize(
        users, {measure: measure for measure in ACTIVITY_MEASURES}, log=True
    )


def build_outlier_flags(inputs: Inputs) -> DataFrame:
    """Return each user's measures, maximum absolute z-score and which log-transformed measures exceed the threshold."""
    users = materialize(inputs.final_users().select("user_id", *ACTIVITY_MEASURES))
    abs_z = {
        measure: f"abs(vector[{index}])"
        for index, measure in enumerate(ACTIVITY_MEASURES)
    }
    outlier_exprs = [
        f"if({z} > {OUTLIER_Z + _Z_TOLERANCE}D, '{measure}', NULL)"
        for measure, z in abs_z.items()
    ]
    return _features(users).rows.selectExpr(
        *users.columns,
        f"greatest({', '.join(abs_z.values())}) AS max_abs_z",
        f"array_compact(array({', '.join(outlier_exprs)})) AS outlier_features",
        f"max_abs_z > {OUTLIER_Z + _Z_TOLERANCE}D AS is_outlier",
    )


def log_outlier_counts(flags: DataFrame) -> dict[str, int]:
    """Log and return outlier counts per measure, and user counts before and after outlier removal."""
    per_measure = [
        f"count_if(array_contains(outlier_features, '{name}')) AS {name}"
        for name in ACTIVITY_MEASURES
    ]
    counts = (
        flags.selectExpr(
            "count(*) AS before", "count_if(NOT is_outlier) AS after", *per_measure
        )
        .first()
        .asDict()
    )
    log.info(
        "Users before and after removing outliers, and outliers per measure: %s", counts
    )
    return counts


def _non_outlier_users(inputs: Inputs) -> DataFrame:
    return (
        build_outlier_flags(inputs)
        .filter("NOT is_outlier")
        .select("user_id", *ACTIVITY_MEASURES)
    )


def ordinary_features(inputs: Inputs) -> StandardizedFeatures:
    """Return the log-transformed measures of non-outlier users, standardised after outlier removal."""
    return _features(_non_outlier_users(inputs))


def activity_outliers(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Flag users with any log-transformed activity measure more than five standard deviations from the mean."""
    flags = build_outlier_flags(Inputs(spark, source_dir, target))
    log_outlier_counts(flags)
    return flags.drop(*ACTIVITY_MEASURES)


def activity_sample(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    size: int = 50_000,
    seed: int = 42,
) -> DataFrame:
    """Draw a reproducible, fixed-size sample of non-outlier users for exploration."""
    sample = sample_per_group(
        _non_outlier_users(Inputs(spark, source_dir, target)), "user_id", size, seed
    )
    return sample.selectExpr("draw", "user_id", "population AS population_count")


def activity_elbow(
    spark: SparkSession, source_dir: str, target: str | None = None, max_k: int = 10
) -> DataFrame:
    """Compute the non-outlier users' elbow curve (inertia for k = 1 to ``max_k``) to choose the number of types."""
    return build_elbow_curve(
        ordinary_features(Inputs(spark, source_dir, target)).rows,
        range(1, max_k + 1),
        SEED,
    )


def activity_clusters(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster non-outlier users into six activity types, numbered by descending size.

    Cluster sizes and means are published as ``activity_cluster_profiles``.
    """
    inputs = Inputs(spark, source_dir, target)
    features = ordinary_features(inputs)
    model, silhouette = cluster_users(features.rows, ACTIVITY_TYPES, SEED)
    labelled = materialize(features.rows.withColumn("cluster", model.label()))
    profiles = profile_clusters(
        labelled, "cluster", ACTIVITY_MEASURES, mean_features(features)
    )
    inputs.warehouse.publish("activity_cluster_profiles", profiles)
    return labelled.select("user_id", "cluster", lit(silhouette).alias("silhouette"))


def activity_components(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    count: int = COMPONENTS,
) -> DataFrame:
    """Report PCA loadings and explained variance for the non-outlier users' activity features."""
    return build_component_report(
        ordinary_features(Inputs(spark, source_dir, target)), count
    )


def activity_component_scores(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    k: int = COARSE_GROUPS,
) -> DataFrame:
    """Project non-outlier users onto three principal components and assign each to one of ``k`` coarse clusters."""
    return cluster_on_components(
        ordinary_features(Inputs(spark, source_dir, target)), k, SEED
    ).drop(*ACTIVITY_MEASURES)


def coarse_activity_profiles(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    k: int = COARSE_GROUPS,
) -> DataFrame:
    """Profile the coarse clusters from ``activity_component_scores`` for comparison with the six activity types."""
    users = cluster_on_components(
        ordinary_features(Inputs(spark, source_dir, target)), k, SEED
    )
    return profile_clusters(
        users, "cluster", ACTIVITY_MEASURES, F.max("silhouette").alias("silhouette")
    )
