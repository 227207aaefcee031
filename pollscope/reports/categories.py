"""Question category comparisons and spot checks of the categorisation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from pollscope.functions import alias_columns
from pollscope.operators.joins import join_dimension
from pollscope.operators.ranking import (
    build_leaderboards,
    with_global_row_number,
    top_n_per_group,
)
from pollscope.operators.sampling import sample_per_group
from pollscope.plans.categories import (
    FALLBACK_CATEGORY,
    build_question_labels,
    build_text_categories,
)
from pollscope.plans.inputs import Inputs
from pollscope.plans.question_metrics import METRIC_TYPES, METRICS
from pollscope.session import materialize
from pollscope.sources import Exports


def _metrics_per_text(inputs: Inputs) -> DataFrame:
    """Deduplicate all-time metrics by text, keeping the lowest question id and adding the text's ``question_count``."""
    first_question_aggs = {name: f"min_by({name}, question_id)" for name in METRICS}
    return (
        inputs.total_metrics()
        .groupBy("category_nlp", "question_text")
        .agg(
            *alias_columns(
                question_count="count(*)",
                first_id="min(question_id)",
                **first_question_aggs,
            )
        )
        .withColumnRenamed("first_id", "question_id")
    )


def category_summary(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Compare the categories by size and by their mean metrics, counting each text once."""
    # Round doubles to 12 decimals first so that floating-point summation error cannot affect how exact halves round.
    mean_templates = {"bigint": "avg({})", "double": "bround(avg({}), 12)"}
    means = {
        f"mean_{name}": f"bround({mean_templates[dtype].format(name)}, 2)"
        for name, dtype in METRIC_TYPES.items()
    }
    aggs = alias_columns(
        question_count="sum(question_count)", text_count="count(*)", **means
    )
    return (
        _metrics_per_text(Inputs(spark, source_dir, target))
        .groupBy("category_nlp")
        .agg(*aggs)
    )


def category_top_questions(
    spark: SparkSession, source_dir: str, target: str | None = None, size: int = 5
) -> DataFrame:
    """List the most voted questions of each category, counting each text once."""
    texts = _metrics_per_text(Inputs(spark, source_dir, target)).select(
        "category_nlp", "question_id", "question_text", "voted_users", "vote_rate"
    )
    return top_n_per_group(
        texts, ["category_nlp"], [desc("voted_users"), "question_id"], size
    )


def category_top_bottom(
    spark: SparkSession, source_dir: str, target: str | None = None, size: int = 10
) -> DataFrame:
    """Count how many of the most voted and least voted questions fall into each category."""
    texts = _metrics_per_text(Inputs(spark, source_dir, target)).select(
        "category_nlp", "question_id", "voted_users"
    )
    leaderboards = build_leaderboards(
        texts, {"top": "voted_users", "bottom": "-voted_users"}, ["question_id"], size
    )
    rank_window = Window.orderBy(
        expr("top_count + bottom_count").desc(), "category_nlp"
    )
    return (
        leaderboards.groupBy("category_nlp")
        .agg(
            *alias_columns(
                top_count="count_if(ranking = 'top')",
                bottom_count="count_if(ranking = 'bottom')",
            )
        )
        .withColumn("position", row_number().over(rank_window))
    )


def weak_question_list(
    spark: SparkSession, source_dir: str, target: str | None = None, percent: int = 30
) -> DataFrame:
    """List the fallback category's questions with the lowest vote rates, for removal or recategorisation."""
    fallback_questions = (
        Inputs(spark, source_dir, target)
        .total_metrics()
        .filter(col("category_nlp") == FALLBACK_CATEGORY)
        .select("question_id", "question_text", "exposed_impressions", "vote_rate")
    )
    return (
        with_global_row_number(fallback_questions, ["vote_rate", "question_id"])
        .filter(f"100 * position <= {percent} * total")
        .select(
            "question_id",
            "position",
            "question_text",
            "exposed_impressions",
            "vote_rate",
        )
    )


def category_samples(
    spark: SparkSession, source_dir: str, size: int = 5, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of question texts from each category for manual review."""
    texts = build_text_categories(Exports(spark, source_dir)).filter(
        "category_nlp IS NOT NULL"
    )
    sample = sample_per_group(
        materialize(texts.select("category_nlp", "question")),
        "question",
        size,
        seed,
        ["category_nlp"],
    )
    return sample.selectExpr(
        "category_nlp", "draw", "question", "population AS text_count"
    )


def question_search(
    spark: SparkSession, source_dir: str, phrase: str = "것 같은"
) -> DataFrame:
    """Return the question texts that contain ``phrase`` as a literal substring, with their assigned categories."""
    texts = build_text_categories(Exports(spark, source_dir))
    return texts.filter(col("question").contains(phrase)).select(
        "question", "category_nlp", "max_similarity"
    )


def user_image_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a shareable card for each chosen user, showing the category in which others choose them most often.

    ``share`` is that category's fraction of the categorised votes the user received, and ``question_id`` is the
    question in it for which they were chosen most. Ties are broken by ascending category name and question id,
    respectively. Self-votes are excluded.
    """
    exports = Exports(spark, source_dir)
    votes = exports["vote_records"].filter("chosen_user_id != user_id")
    per_question = votes.groupBy(expr("chosen_user_id AS user_id"), "question_id").agg(
        *alias_columns(votes="count(*)")
    )
    categories = (
        build_question_labels(exports)
        .filter("category_nlp IS NOT NULL")
        .drop("question_text")
    )
    per_category = (
        join_dimension(
            per_question,
            materialize(categories),
            "question_id",
            spread_by="user_id",
            keys_like=votes,
        )
        .groupBy("user_id", "category_nlp")
        .agg(
            *alias_columns(
                chosen_count="sum(votes)",
                question_id="min_by(question_id, struct(-votes, question_id))",
            )
        )
        .withColumn(
            "share",
            col("chosen_count")
            / F.sum("chosen_count").over(Window.partitionBy("user_id")),
        )
    )
    return top_n_per_group(
        per_category, ["user_id"], [desc("chosen_count"), "category_nlp"], 1
    ).drop("rank")
