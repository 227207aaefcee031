"""Keyword extraction that strips a question's common ending, final particle and stop words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from pollscope.functions import alias_columns
from pollscope.sources import Exports

# Nearly every question asks for "the person who" or "the friend who", so these endings say nothing about its subject.
COMMON_ENDINGS = "사람은 사람 친구는 친구".split()
FINAL_PARTICLES = "은 는 이 가 을 를 와 과 도 만 까지 라도".split()
# Hedges, intensifiers, pronouns, and nouns common to most questions.
STOP_WORDS = (
    "같 같다 같이 듯 제일 가장 뭐 여기 너 얘는 애 항상 되게 정말 진짜 좀 제법 엄청 꽤 사람 친구 누구 이 그 저 학교"
).split()


def distinct_texts(questions: DataFrame) -> DataFrame:
    """Deduplicate questions by text (``question``), keeping the lowest ``id`` for each."""
    texts = questions.filter("question_text IS NOT NULL").selectExpr(
        "question_text AS question", "id"
    )
    return texts.groupBy("question").agg(*alias_columns(id="min(id)"))


def with_keywords(texts: DataFrame, text_col: str = "question") -> DataFrame:
    """Add ``stripped`` (the lowercased text without question marks or its ending) and ``processed`` (its keywords)."""
    stripped = replace(lower(text_col), lit("?"))
    for endings in (COMMON_ENDINGS, FINAL_PARTICLES):
        stripped = regexp_replace(stripped, rf"(?:{'|'.join(endings)})\z", "")
    tokens = regexp_extract_all("stripped", lit(r"\P{IsWhite_Space}+"), 0)
    keywords = F.filter(tokens, lambda token: ~token.isin(STOP_WORDS))
    return texts.withColumn("stripped", stripped).withColumn(
        "processed", array_join(keywords, " ")
    )


def question_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract keywords from each distinct question text."""
    return with_keywords(distinct_texts(Exports(spark, source_dir)["questions"])).drop(
        "id"
    )
