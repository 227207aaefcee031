"""User activity comparisons and significance tests across friend-count quartiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, element_at, lit

from pollscope.functions import alias_columns
from pollscope.operators.joins import union_all
from pollscope.operators.normality import MAX_SAMPLE_SIZE, shapiro_wilk
from pollscope.operators.sampling import sample_per_group
from pollscope.operators.significance import SIGNIFICANCE_LEVEL, kruskal_wallis, levene
from pollscope.operators.summaries import with_quantile_bins
from pollscope.plans.inputs import Inputs
from pollscope.session import materialize

# Dashboard labels for the quartiles, in ascending order of friend count.
QUARTILE_LABELS = ["1구간(하위25%)", "2구간(25-50%)", "3구간(50-75%)", "4구간(상위25%)"]

COMPARED_METRICS = (
    "friend_count",
    "point",
    "attendance_date_count",
    "vote_cnt",
    "chosen_cnt",
    "buy_cnt",
    "alarm_count",
    "pointuse_cnt",
    "pointget_cnt",
)
TESTED_METRICS = ("vote_cnt", "buy_cnt", "chosen_cnt", "pointuse_cnt", "pointget_cnt")


def build_friend_quartiles(inputs: Inputs, metrics: Sequence[str] = ()) -> DataFrame:
    """Select ``metrics`` from ``total_users`` and add each user's friend-count ``quartile`` and its bin edges."""
    columns = dict.fromkeys(["user_id", "friend_count", *metrics])
    users = materialize(inputs.total_users().select(*columns))
    return with_quantile_bins(
        users, "friend_count", len(QUARTILE_LABELS)
    ).withColumnRenamed("bin", "quartile")


def _pad_quartiles(users: DataFrame) -> DataFrame:
    """Add one row of nulls per quartile so that empty quartiles still form a group. Aggregates ignore the nulls."""
    quartiles = users.sparkSession.range(
        1, len(QUARTILE_LABELS) + 1, numPartitions=1
    ).selectExpr("int(id) AS quartile")
    return union_all([users, quartiles])


def friend_quartiles(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Assign every user to a friend-count quartile; the bottom quartile is the target list for friend invitations."""
    label = element_at(lit(QUARTILE_LABELS), col("quartile")).alias("label")
    users = build_friend_quartiles(Inputs(spark, source_dir, target))
    return users.select(
        "user_id", "friend_count", "quartile", label, "lower_edge", "upper_edge"
    )


def friend_quartile_means(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Compare the four quartiles by size, friend-count range and mean activity."""
    users = build_friend_quartiles(Inputs(spark, source_dir, target), COMPARED_METRICS)
    means = {
        f"mean_{metric}": f"bround(avg({metric}), 2)" for metric in COMPARED_METRICS
    }
    aggs = alias_columns(
        user_count="count(user_id)",
        min_friends="min(friend_count)",
        max_friends="max(friend_count)",
        **means,
    )
    return _pad_quartiles(users).groupBy("quartile").agg(*aggs)


def friend_quartile_uplift(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the ratio of the top quartile's mean to the bottom quartile's mean for each metric."""
    users = build_friend_quartiles(Inputs(spark, source_dir, target), COMPARED_METRICS)
    means_template = "struct(avg({0}) FILTER (WHERE quartile = 1) AS bottom, avg({0}) FILTER (WHERE quartile = 4) AS top)"
    return (
        users.agg(
            *alias_columns(
                **{metric: means_template.format(metric) for metric in COMPARED_METRICS}
            )
        )
        .unpivot([], None, "metric", "means")
        .selectExpr(
            "metric",
            "means.bottom AS bottom_mean",
            "means.top AS top_mean",
            "try_divide(means.top, means.bottom) AS uplift",
        )
    )


def quartile_normality(
    spark: SparkSession, source_dir: str, target: str | None = None, seed: int = 42
) -> DataFrame:
    """Test each metric for normality within each quartile, to choose between parametric and rank-based tests.

    Shapiro-Wilk supports at most 5,000 values, so a larger quartile is tested on a random sample of that size.
    """
    users = build_friend_quartiles(Inputs(spark, source_dir, target), TESTED_METRICS)
    sample = sample_per_group(users, "user_id", MAX_SAMPLE_SIZE, seed, by=["quartile"])
    any_non_normal = coalesce(
        F.max("is_non_normal").over(Window.partitionBy("metric")), lit(False)
    )
    return (
        shapiro_wilk(_pad_quartiles(sample), TESTED_METRICS, by=["quartile"])
        .selectExpr(
            "column_name AS metric",
            "quartile",
            "n",
            "w",
            "p_value",
            f"p_value < {SIGNIFICANCE_LEVEL} AS is_non_normal",
        )
        .withColumn("any_non_normal", any_non_normal)
    )


def quartile_levene(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Run Levene's test on each metric for equal variances across quartiles."""
    users = build_friend_quartiles(Inputs(spark, source_dir, target), TESTED_METRICS)
    return levene(users, "quartile", TESTED_METRICS).withColumnRenamed(
        "column_name", "metric"
    )


def quartile_kruskal(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Run the Kruskal-Wallis test on each metric for differences between quartiles."""
    users = build_friend_quartiles(Inputs(spark, source_dir, target), TESTED_METRICS)
    return kruskal_wallis(users, "quartile", TESTED_METRICS).withColumnRenamed(
        "column_name", "metric"
    )
