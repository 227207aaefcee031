"""Unsupervised clustering of questions into themes, and silhouette scoring of groupings of question embeddings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from pollscope.functions import alias_columns
from pollscope.operators.encoders import Encoder
from pollscope.operators.kmeans import Clustering, fit_kmeans
from pollscope.operators.points import build_point_set
from pollscope.operators.sampling import sample_per_group
from pollscope.operators.silhouette import label_silhouettes, mean_silhouettes
from pollscope.plans.categories import build_text_categories, text_vectors
from pollscope.session import materialize, run_concurrently, create_local_dataframe
from pollscope.sources import Exports, Warehouse
from pollscope.texts.encoding import DEFAULT_ENCODER
from pollscope.texts.keywords import distinct_texts, with_keywords

SEED = 42
THEME_COUNTS = range(4, 9)
SAMPLES_PER_THEME = 5

_SWEEP_COLUMNS = (
    "k int, text_count bigint, inertia double, silhouette double, is_best boolean"
)


@dataclass(frozen=True, eq=False)
class Trial:
    """A fitted clustering and its silhouette score for one value of k."""

    k: int
    text_count: int
    clustering: Clustering
    silhouette: float

    def as_row(self, best_trial: "Trial") -> tuple:
        """Return the trial as a row of the sweep report."""
        return (
            self.k,
            self.text_count,
            self.clustering.inertia,
            self.silhouette,
            self is best_trial,
        )


def sweep_themes(texts: DataFrame) -> list[Trial]:
    """Fit and score k-means on (``id``, ``vector``) rows for each candidate k below the distinct vector count."""
    points = build_point_set(texts, "id")
    clusterings = fit_kmeans(
        points, [k for k in THEME_COUNTS if k < points.distinct], SEED
    )
    if not clusterings:
        return []
    scores = mean_silhouettes(
        points.rows,
        {f"k{k}": clustering.label() for k, clustering in clusterings.items()},
    )
    return [
        Trial(k, points.size, clustering, scores[f"k{k}"])
        for k, clustering in clusterings.items()
    ]


def select_best_trial(trials: list[Trial]) -> Trial:
    """Return the trial with the highest silhouette score, choosing the first on ties."""
    if not trials:
        raise ValueError(
            f"Finding themes takes more than {THEME_COUNTS[0]} distinct question vectors."
        )
    return max(trials, key=lambda trial: trial.silhouette)


def _load_embedded_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    texts = text_vectors(Exports(spark, source_dir)["questions"]).filter(
        "id IS NOT NULL"
    )
    return texts.selectExpr(
        "id", "question", "CAST(embedding AS array<double>) AS vector"
    )


def question_cluster_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score clusterings of the question embeddings for k from 4 to 8 and flag the best."""
    trials = sweep_themes(_load_embedded_texts(spark, source_dir))
    return create_local_dataframe(
        spark,
        [trial.as_row(select_best_trial(trials)) for trial in trials],
        _SWEEP_COLUMNS,
    )


def question_clusters(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Assign each distinct text that has an embedding to a cluster, using the k with the best silhouette score.

    Also publishes cluster sizes and sample texts to ``question_cluster_samples`` to help with naming the themes.
    """
    texts = materialize(_load_embedded_texts(spark, source_dir))
    best_trial = select_best_trial(sweep_themes(texts))
    assignments = materialize(
        texts.select("question", best_trial.clustering.label().alias("cluster"))
    )
    samples = sample_per_group(
        assignments, "question", SAMPLES_PER_THEME, SEED, by=["cluster"]
    )
    Warehouse(spark, target).publish(
        "question_cluster_samples",
        samples.withColumnRenamed("population", "text_count"),
    )
    return assignments.select(
        "*",
        *alias_columns(best_k=lit(best_trial.k), silhouette=lit(best_trial.silhouette)),
    )


def category_silhouette(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute per-category and overall silhouette scores for the question embeddings."""
    texts = build_text_categories(Exports(spark, source_dir))
    points = texts.selectExpr(
        "id", "1L AS weight", "embedding AS vector", "category_nlp"
    )
    labelling_window = Window.partitionBy("labelling")
    overall_score = F.sum(expr("size * silhouette")).over(labelling_window) / F.sum(
        "size"
    ).over(labelling_window)
    return label_silhouettes(points, {"category": "category_nlp"}).select(
        *alias_columns(category_nlp="label", text_count="size"),
        "silhouette",
        overall_score.alias("overall_silhouette"),
    )


def keyword_cluster_comparison(
    spark: SparkSession, source_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Compare clusterings of raw-text embeddings and keyword embeddings by silhouette score.

    Returns one row per ``variant`` and k. Both variants cover the same texts and use the same encoder, and
    ``is_best`` flags the single best trial across both.
    """
    texts = with_keywords(distinct_texts(Exports(spark, source_dir)["questions"]))
    variants = {"raw": "question", "keywords": "processed"}

    def run_sweep(column: str) -> list[Trial]:
        encoded = encoder(texts.selectExpr("id", f"{column} AS text"))
        return sweep_themes(
            encoded.selectExpr("id", "CAST(embedding AS array<double>) AS vector")
        )

    sweeps = dict(
        zip(
            variants, run_concurrently(spark, run_sweep, variants.values()), strict=True
        )
    )
    all_trials = [trial for trials in sweeps.values() for trial in trials]
    rows = [
        (variant, *trial.as_row(select_best_trial(all_trials)))
        for variant, trials in sweeps.items()
        for trial in trials
    ]
    return create_local_dataframe(spark, rows, f"variant string, {_SWEEP_COLUMNS}")
