"""Question and topic embeddings from a pluggable encoder, for catalogs without precomputed embeddings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pollscope.defaults import RUN_DAY
from pollscope.functions import alias_columns
from pollscope.operators.encoders import Encoder, hashing_encoder
from pollscope.operators.joins import union_all
from pollscope.plans.categories import MIN_SIMILARITY, build_text_categories, categorize
from pollscope.plans.question_metrics import (
    read_impressions_up_to,
    publish_daily_metrics,
    publish_metric_inputs,
)
from pollscope.session import materialize, task_count
from pollscope.sources import Exports, Warehouse

DEFAULT_ENCODER = hashing_encoder()


def _topic_texts(topics: DataFrame) -> DataFrame:
    return topics.selectExpr("id", "name", "array_join(phrases, ' ') AS text")


def _encode_distinct_texts(texts: DataFrame, encoder: Encoder) -> DataFrame:
    # Texts are small but expensive to encode, so repartition across all cores regardless of data size.
    return encoder(texts.distinct().repartition(task_count(texts.sparkSession), "text"))


def categorize_with_encoder(
    questions: DataFrame,
    topics: DataFrame,
    encoder: Encoder,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Categorize the distinct question texts using embeddings from ``encoder`` instead of the stored ones."""
    texts = _encode_distinct_texts(
        questions.selectExpr("question_text AS text").filter("text IS NOT NULL"),
        encoder,
    )
    categorized = categorize(
        texts.withColumnRenamed("text", "question"),
        encoder(_topic_texts(topics)),
        min_similarity,
    )
    return categorized.drop("embedding")


def question_encoding(
    spark: SparkSession, source_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Encode the question texts and each topic's concatenated phrases, deduplicating them first."""
    questions, topics = (
        Exports(spark, source_dir).tables("questions", "topics").values()
    )
    texts = union_all(
        [
            questions.filter("question_text IS NOT NULL").selectExpr(
                "'question' AS source", "question_text AS text"
            ),
            _topic_texts(topics).selectExpr("'topic' AS source", "text"),
        ]
    )
    return _encode_distinct_texts(texts, encoder)


def new_question_categories(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_day: date = RUN_DAY,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Fill in missing categories by encoding the questions that have impressions but no stored embedding.

    Publishes the daily per-question metrics with these categories as ``question_metrics_categorised``. Returns each
    shown text with its category, its totals from that table, and an ``is_encoded`` flag for texts encoded here.
    """
    exports = Exports(spark, source_dir)
    warehouse = Warehouse(spark, target)
    publish_metric_inputs(exports, warehouse, run_day)
    columns = ("question", "category_nlp", "max_similarity")
    shown_texts = (
        read_impressions_up_to(warehouse, run_day)
        .selectExpr("question_text AS question")
        .distinct()
    )
    stored_categories = materialize(
        build_text_categories(exports)
        .join(shown_texts, "question", "semi")
        .select(*columns)
    )
    categorized = stored_categories.filter("category_nlp IS NOT NULL").selectExpr(
        "*", "false AS is_encoded"
    )
    missing = stored_categories.filter("category_nlp IS NULL").selectExpr(
        "question AS question_text"
    )
    encoded = categorize_with_encoder(missing, exports["topics"], encoder).selectExpr(
        *columns, "true AS is_encoded"
    )
    categories = materialize(categorized.union(encoded))

    metrics = publish_daily_metrics(
        exports, warehouse, run_day, categories, "question_metrics_categorised"
    ).rows
    aggs = {
        name: f"sum({name})"
        for name in ("exposed_impressions", "voted_users", "point_used_total")
    }
    totals = metrics.groupBy(*alias_columns(question="question_text")).agg(
        *alias_columns(**aggs)
    )
    return categories.join(totals, "question").select(
        "question", "is_encoded", *columns[1:], *aggs
    )
