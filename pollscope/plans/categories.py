"""Question categorization: assign each distinct text to the topic with the most similar embedding."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    inline,
    min_by,
    struct,
    when,
)

from pollscope.functions.vectors import array_literal, dot, is_valid_vector, norm
from pollscope.operators.joins import join_dimension
from pollscope.plans.impressions import select_question_texts
from pollscope.session import collect_at_most
from pollscope.sources import Exports

EMBEDDING_DIMENSIONS = 32
FALLBACK_CATEGORY = "기타"
MIN_SIMILARITY = 0.35
MAX_TOPICS = 100


def text_vectors(
    questions: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Deduplicate by text (``question``), keeping the lowest ``id`` with a valid vector and its ``embedding``.

    Both are null for texts with no valid vector.
    """
    valid_id = when(is_valid_vector("embedding", dimensions), col("id"))
    return (
        questions.filter("question_text IS NOT NULL")
        .select(
            col("question_text").alias("question"),
            valid_id.alias("usable_id"),
            "embedding",
        )
        .groupBy("question")
        .agg(
            F.min("usable_id").alias("id"),
            min_by("embedding", "usable_id").alias("embedding"),
        )
    )


def categorize(
    texts: DataFrame, topics: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add ``category_nlp``, ``max_similarity`` and per-topic cosine similarities (``sim_1``, ...) from ``embedding``.

    Topics are ordered by ascending ID, and ties go to the first. Texts below ``min_similarity`` for every topic get
    the fallback category. A zero vector has similarity 0, and a null vector yields nulls.
    """
    topic_rows = sorted(
        collect_at_most(topics.select("id", "name", "embedding"), MAX_TOPICS, "topics")
    )
    similarities = {}
    for i, topic in enumerate(topic_rows, start=1):
        norm_product = col("_length") * math.hypot(*topic.embedding)
        dot_product = dot("embedding", array_literal(topic.embedding))
        similarities[f"sim_{i}"] = when(norm_product == 0, 0.0).otherwise(
            dot_product / norm_product
        )
    # Exploding a single-element array stops the optimizer from duplicating these expressions in downstream filters.
    similarity_cols = inline(
        array(
            struct(
                *[similarity.alias(name) for name, similarity in similarities.items()]
            )
        )
    )
    scored = texts.withColumn("_length", norm("embedding")).select("*", similarity_cols)

    max_similarity = array_max(array(*similarities))
    nearest_topic = coalesce(
        *[
            when(col(name) == max_similarity, topic.name)
            for name, topic in zip(similarities, topic_rows, strict=True)
        ]
    )
    category = when(max_similarity < min_similarity, FALLBACK_CATEGORY).otherwise(
        nearest_topic
    )
    return scored.select(
        *texts.columns,
        category.alias("category_nlp"),
        max_similarity.alias("max_similarity"),
        *similarities,
    )


def build_text_categories(exports: Exports) -> DataFrame:
    """Return each distinct question text with its embedding, category and topic similarities."""
    questions, topics = exports.tables("questions", "topics").values()
    return categorize(text_vectors(questions), topics)


def build_question_labels(
    exports: Exports, text_categories: DataFrame | None = None
) -> DataFrame:
    """Return ``question_id``, ``question_text`` and ``category_nlp`` for questions with a text in ``text_categories``.

    Defaults to all texts, categorized by their stored embeddings.
    """
    text_categories = (
        build_text_categories(exports) if text_categories is None else text_categories
    )
    categories = text_categories.selectExpr("question AS question_text", "category_nlp")
    labelled = join_dimension(
        select_question_texts(exports["questions"]),
        categories,
        "question_text",
        spread_by="question_id",
    )
    return labelled.select("question_id", "question_text", "category_nlp")


def question_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each distinct question text its most similar topic, or the fallback category if none is similar enough."""
    return build_text_categories(Exports(spark, source_dir)).drop("id", "embedding")
