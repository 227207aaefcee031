"""Main segmentation: cluster active users into three segments on three principal components."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, map_from_arrays

from pollscope.functions import alias_columns
from pollscope.operators.features import StandardizedFeatures, fit_pca, standardize
from pollscope.operators.kmeans import fit_kmeans
from pollscope.operators.points import build_point_set
from pollscope.plans.inputs import Inputs
from pollscope.plans.users import total_users
from pollscope.segments.common import (
    COMPONENTS,
    profile_clusters,
    cluster_users,
    build_component_report,
    build_elbow_curve,
    mean_features,
    reduced,
    cluster_on_components,
)
from pollscope.session import materialize, run_concurrently, call_concurrently
from pollscope.sources import Warehouse

log = logging.getLogger(__name__)

SEED = 123
SEGMENTS = 3
ATTENDEE_CLUSTERS = 4
# Vote count of a single extreme outlier account, which would skew a cluster centroid.
OUTLIER_VOTE_COUNT = 2786

_OTHER_MEASURES = (
    "pending_chat",
    "friend_count",
    "vote_cnt",
    "buy_cnt",
    "chosen_cnt",
    "pointuse_cnt",
)
SEGMENT_MEASURES = ("attendance_date_count", *_OTHER_MEASURES)
ATTENDEE_MEASURES = ("attendance_count", *_OTHER_MEASURES)


def activity_state(outlier_votes: int = OUTLIER_VOTE_COUNT) -> Column:
    """Label a ``total_users`` row with its exclusion reason, or otherwise as active or inactive."""
    return expr(f"""
        CASE WHEN vote_cnt = {outlier_votes:d} THEN 'vote_outlier'
             WHEN pending_chat < 0 THEN 'negative_chat'
             WHEN ban_status = 'W' THEN 'withdrawn'
             WHEN friend_count = 0 THEN 'no_friends'
             WHEN vote_cnt != 0 OR chosen_cnt != 0 OR attendance_date_count != 0 THEN 'active'
             ELSE 'inactive'
        END""")


def log_state_counts(users: DataFrame) -> dict[str, int]:
    """Log and return the user count for each ``state``."""
    counts = dict(sorted(users.groupBy("state").count().collect()))
    log.info(
        "%d users are kept for segmentation: %s",
        counts.get("active", 0) + counts.get("inactive", 0),
        counts,
    )
    return counts


def build_behaviour_features(
    users: DataFrame, measures: tuple[str, ...] = SEGMENT_MEASURES
) -> StandardizedFeatures:
    """Log-transform the measures and one-hot encoded ban status to reduce skew, then standardise them."""
    return standardize(
        users,
        {measure: measure for measure in measures},
        log=True,
        indicators_of="ban_status",
    )


def _build_active_features(inputs: Inputs) -> StandardizedFeatures:
    active = inputs.total_users().filter(activity_state() == "active")
    return build_behaviour_features(
        materialize(active.select("user_id", "ban_status", *SEGMENT_MEASURES))
    )


def attendee_features(inputs: Inputs) -> StandardizedFeatures:
    """Build features for ``final_users`` with any attendance, excluding the vote outlier and negative chat counts."""
    attendees = inputs.final_users().filter(
        f"attendance_count > 0 AND vote_cnt != {OUTLIER_VOTE_COUNT} AND pending_chat >= 0"
    )
    raw_features = materialize(
        attendees.select("user_id", "ban_status", *ATTENDEE_MEASURES)
    )
    return build_behaviour_features(raw_features, ATTENDEE_MEASURES)


def user_activity_split(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    outlier_votes: int = OUTLIER_VOTE_COUNT,
) -> DataFrame:
    """Flag users who would distort the segmentation, and label the rest as active or inactive."""
    users = Inputs(spark, source_dir, target).total_users()
    states = materialize(
        users.select("user_id", activity_state(outlier_votes).alias("state"))
    )
    log_state_counts(states)
    return states


def segment_features(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Return the active users' standardised features in long format, one row per user and feature."""
    features = _build_active_features(Inputs(spark, source_dir, target))
    feature_map = map_from_arrays(lit(features.names), "vector")
    return features.rows.select(
        "user_id", explode(feature_map).alias("feature", "value")
    )


def segment_components(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    count: int = COMPONENTS,
) -> DataFrame:
    """Report PCA loadings and explained variance for the active users' features."""
    return build_component_report(
        _build_active_features(Inputs(spark, source_dir, target)), count
    )


def segment_elbow(
    spark: SparkSession, source_dir: str, target: str | None = None, max_k: int = 10
) -> DataFrame:
    """Compute the active users' elbow curve (inertia for k = 1 to ``max_k``) to choose the number of segments."""
    return build_elbow_curve(
        _build_active_features(Inputs(spark, source_dir, target)).rows,
        range(1, max_k + 1),
        SEED,
    )


def user_segments(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Assign three PCA scores and a segment to each active user in the published ``total_users`` table.

    Segments are numbered by descending size. If the target has no ``total_users`` table, it is built first.
    """
    warehouse = Warehouse(spark, target)
    is_published = warehouse.run_day("total_users") is not None
    users = (
        warehouse.read("total_users")
        if is_published
        else total_users(spark, source_dir, warehouse.root)
    )
    users = users.withColumn("state", activity_state())
    active = users.filter("state = 'active'").select(
        "user_id", "ban_status", *SEGMENT_MEASURES
    )
    features, _ = call_concurrently(
        spark, lambda: build_behaviour_features(active), lambda: log_state_counts(users)
    )
    return cluster_on_components(features, SEGMENTS, SEED).drop(
        "ban_status", *SEGMENT_MEASURES
    )


def segment_profiles(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Profile each segment by size and mean activity to distinguish dormant, social and heavy users."""
    scores = reduced(_build_active_features(Inputs(spark, source_dir, target)))
    points = build_point_set(scores, "user_id")
    model = fit_kmeans(points, [SEGMENTS], SEED)[SEGMENTS]
    profiles = profile_clusters(
        scores.withColumn("cluster", model.label()), "cluster", SEGMENT_MEASURES
    )
    return profiles.selectExpr(
        "cluster",
        "user_count",
        f"{points.size}L AS active_users",
        f"user_count / {points.size} AS share",
        "* EXCEPT (cluster, user_count)",
    )


def attendee_cluster_comparison(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster users with any attendance on all features and on three components to assess the effect of PCA.

    Cluster sizes and means are published as ``attendee_clusters_full`` and ``attendee_clusters_reduced``.
    """
    inputs = Inputs(spark, source_dir, target)
    features = attendee_features(inputs)
    scores = fit_pca(features, COMPONENTS).project(
        features.rows.selectExpr("*", "vector AS features")
    )
    (full_model, full_silhouette), (reduced_model, reduced_silhouette) = (
        run_concurrently(
            spark,
            lambda users: cluster_users(users, ATTENDEE_CLUSTERS, SEED),
            [features.rows, scores],
        )
    )
    labels = alias_columns(
        cluster_full=full_model.label("features"), cluster_reduced=reduced_model.label()
    )
    labelled = materialize(
        scores.select("user_id", *labels, "features", *ATTENDEE_MEASURES)
    )
    for space in ("full", "reduced"):
        profiles = profile_clusters(
            labelled,
            f"cluster_{space}",
            ATTENDEE_MEASURES,
            mean_features(features, "features"),
        )
        inputs.warehouse.publish(f"attendee_clusters_{space}", profiles)
    return labelled.drop("features", *ATTENDEE_MEASURES).withColumns(
        {
            "silhouette_full": lit(full_silhouette),
            "silhouette_reduced": lit(reduced_silhouette),
        }
    )
