"""Voter segmentation by vote volume, read rate and response time."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pollscope.operators.features import standardize
from pollscope.operators.joins import union_all
from pollscope.plans.inputs import Inputs
from pollscope.reports.responses import build_engagement
from pollscope.segments.common import profile_clusters, cluster_users, build_elbow_curve
from pollscope.session import materialize

SEED = 42
FIRST_CLUSTERS = 4
ENGAGEMENT_MEASURES = ("questions_sent", "read_rate", "avg_response_time")


def _voters_with_complete_measures(inputs: Inputs) -> DataFrame:
    return materialize(build_engagement(inputs).dropna())


def _standardize_measures(voters: DataFrame) -> DataFrame:
    return standardize(
        voters, {measure: measure for measure in ENGAGEMENT_MEASURES}
    ).rows


def _cluster_voters(
    voters: DataFrame, k: int, cluster_column: str
) -> tuple[DataFrame, Column]:
    """Return the voters with cluster labels ordered by ascending response time, and the silhouette score."""
    scaled = _standardize_measures(voters)
    model, silhouette = cluster_users(scaled, k, SEED)
    mean_response_times = model.means[:, ENGAGEMENT_MEASURES.index("avg_response_time")]
    ordered_model = model.renumbered(np.argsort(mean_response_times, kind="stable"))
    return scaled.withColumn(cluster_column, ordered_model.label()).drop("vector"), lit(
        silhouette
    )


def engagement_elbow(
    spark: SparkSession, source_dir: str, target: str | None = None, max_k: int = 15
) -> DataFrame:
    """Compute the voters' elbow curve (inertia for k = 1 to ``max_k``) to choose the number of clusters."""
    return build_elbow_curve(
        _standardize_measures(
            _voters_with_complete_measures(Inputs(spark, source_dir, target))
        ),
        range(1, max_k + 1),
        SEED,
    )


def engagement_clusters(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster voters by volume, read rate and response time, then recluster all but the slowest cluster.

    The initial clusters' sizes and mean measures are published as ``engagement_cluster_profiles``.
    """
    inputs = Inputs(spark, source_dir, target)
    voters, silhouette = _cluster_voters(
        _voters_with_complete_measures(inputs), FIRST_CLUSTERS, "cluster"
    )
    voters = materialize(voters)
    profiles = profile_clusters(voters, "cluster", ENGAGEMENT_MEASURES)
    inputs.warehouse.publish("engagement_cluster_profiles", profiles)

    is_slowest = col("cluster") == FIRST_CLUSTERS - 1
    reclustered, new_silhouette = _cluster_voters(
        voters.filter(~is_slowest), FIRST_CLUSTERS - 1, "new_cluster"
    )
    return union_all([reclustered, voters.filter(is_slowest)]).select(
        "user_id",
        "cluster",
        "new_cluster",
        silhouette.alias("silhouette"),
        new_silhouette.alias("new_silhouette"),
    )
