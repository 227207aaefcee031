"""Rule-based lemmatisation of the nouns and verbs in the questions, without an external dictionary.

The vocabulary is derived from the question catalogue: a word that appears with an unambiguous particle in any question
is treated as a noun everywhere. Common verbs are matched against their conjugated forms; other verbs are inferred from
their suffix and their neighbouring words across the catalogue. Each distinct word is analysed once. These rules are
heuristics, and a word that matches none of them is left unchanged.
"""

from collections.abc import Sequence
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lag,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    when,
)

from pollscope.functions import alias_columns
from pollscope.operators.joins import join_dimension
from pollscope.session import materialize, create_local_dataframe
from pollscope.sources import Exports
from pollscope.texts import korean
from pollscope.texts.keywords import STOP_WORDS, distinct_texts
from pollscope.texts.verb_forms import verb_stem

STOP_LEMMAS = (*korean.BOUND_NOUNS, *korean.AUXILIARIES)

_WITHOUT_LAST_SYLLABLE = "left(word, length(word) - 1)"
# Candidate lemmas in priority order, from the strongest evidence to the weakest.
_LEMMA = """
    CASE WHEN is_function_word THEN NULL
         WHEN is_noun THEN word
         WHEN verb IS NOT NULL AND NOT (stem_is_noun AND length(stem) > 1) THEN verb
         WHEN likely_verb IS NOT NULL AND NOT (stem_is_noun AND (length(stem) > 1 OR NOT precedes_head))
              THEN likely_verb
         WHEN stem_is_noun OR stem_is_word AND stem != word THEN stem
         ELSE coalesce(likely_stem, word)
    END"""


def _normalize_unicode(form: str, text: Column | str) -> Column:
    """Apply a Unicode normalisation form with a pandas UDF, since Spark has no built-in equivalent."""

    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize(form)

    return pandas_udf(normalize, "string")(text)


def _strip_longest_suffix(*suffix_lists: list[str]) -> Column:
    """Strip the longest matching suffix from ``word``, or return null if none matches."""
    suffix_pattern = "|".join(chain(*suffix_lists))
    return expr(f"nullif(regexp_extract(word, '^(.+?)(?:{suffix_pattern})$'), '')")


def _likely_stem() -> Column:
    """Strip a probable trailing particle from ``word``.

    이 counts as a particle after any consonant except ㅇ, as in 손이 but not 고양이.
    로 counts as a particle after a stem of at least two syllables that ends in a vowel or ㄹ.
    """
    has_particle = "sounds RLIKE '[ᆨ-ᆻᆽ-ᇂ]\u110b\u1175$' OR length(word) > 2 AND sounds RLIKE '[ᅡ-ᅵᆯ]\u1105\u1169$'"
    fallback_stem = expr(f"if({has_particle}, {_WITHOUT_LAST_SYLLABLE}, NULL)")
    return coalesce(
        _strip_longest_suffix(korean.UNAMBIGUOUS_PARTICLES, korean.LIKELY_PARTICLES),
        fallback_stem,
    )


def _aggregate_word_contexts(words: DataFrame) -> DataFrame:
    """Aggregate context flags over all occurrences of each ``word`` and add its NFD form as ``sounds``."""

    def next_word_starts_with(prefixes: list[str]) -> str:
        return f"next_word RLIKE '^(?:{'|'.join(prefixes)})'"

    is_inside = f"NOT {next_word_starts_with(korean.QUESTION_WORDS)}"
    conditions = {
        "is_inside": is_inside,
        "precedes_head": next_word_starts_with(korean.HEAD_NOUNS),
        "precedes_auxiliary": next_word_starts_with([*korean.AUXILIARY_FORMS, "싶"]),
        "precedes_negation": next_word_starts_with(korean.NEGATIONS),
        "follows_argument": f"{is_inside} AND last_word RLIKE '.[을를이가]$|^(?:{'|'.join(korean.DEGREE_ADVERBS)})$'",
    }
    contexts = words.groupBy("word").agg(
        *alias_columns(
            **{name: f"bool_or({condition})" for name, condition in conditions.items()}
        )
    )
    return contexts.withColumn("sounds", _normalize_unicode("NFD", "word"))


def _match_verb_forms(vocabulary: DataFrame) -> DataFrame:
    """Return the words that end in a known verb form, keeping the longest match per word.

    ``verb`` is the dictionary form, and ``links`` flags a connective form.
    """
    forms = [
        (
            form,
            stem,
            is_connective,
            stem in korean.DERIVATIONAL_SUFFIXES or len(stem) > 1,
        )
        for stem in korean.DERIVATIONAL_SUFFIXES + korean.COMMON_STEMS
        for form, is_connective in korean.conjugations(stem)
    ]
    known_forms = create_local_dataframe(
        vocabulary.sparkSession,
        forms,
        "form string, stem string, links boolean, closes boolean",
    )
    max_form_length = max(len(form) for form, *_ in forms)
    suffixes_expr = f"explode(transform(sequence(1, least(length(word), {max_form_length})), n -> right(word, n))) AS form"
    candidate_expr = "struct(length(form), left(word, length(word) - length(form)) || stem || '다' AS verb, links)"
    return (
        vocabulary.selectExpr("word", suffixes_expr)
        .join(broadcast(known_forms), "form")
        .where("closes OR form = word")
        .groupBy("word")
        .agg(*alias_columns(reading=f"max({candidate_expr})"))
        .select("word", "reading.verb", "reading.links")
    )


def analyse_words(words: DataFrame) -> DataFrame:
    """Derive ``lemma`` and ``verb`` for each distinct ``word``, using ``last_word`` and ``next_word`` as context.

    ``lemma`` is null for a word that is neither a noun nor a verb. ``verb`` is the dictionary form of a word that
    matches a known verb form.
    """
    likely_verb = _normalize_unicode("NFC", concat(verb_stem("sounds"), lit("다")))
    has_particle = _strip_longest_suffix(korean.UNAMBIGUOUS_PARTICLES).isNotNull()
    vocabulary = materialize(
        _aggregate_word_contexts(words).withColumn(
            "likely_verb", when(~has_particle, likely_verb)
        )
    )
    plain_noun = when(col("word").isin(korean.PLAIN_NOUNS), col("word"))
    with_nouns = vocabulary.withColumn(
        "noun",
        coalesce(plain_noun, _strip_longest_suffix(korean.UNAMBIGUOUS_PARTICLES)),
    )
    noun_flags = (
        with_nouns.selectExpr("stack(2, word, false, noun, true) AS (word, is_noun)")
        .groupBy("word")
        .agg(*alias_columns(is_noun="bool_or(is_noun)"))
    )
    morphology_columns = alias_columns(
        stem=_strip_longest_suffix(
            korean.UNAMBIGUOUS_PARTICLES,
            korean.LIKELY_PARTICLES,
            korean.AMBIGUOUS_PARTICLES,
        ),
        likely_stem=_likely_stem(),
        is_function_word=col("word").isin(korean.FUNCTION_WORDS)
        | col("word").rlike(".히$"),
    )
    stem_flags = noun_flags.selectExpr(
        "word AS stem", "is_noun AS stem_is_noun", "length(word) > 1 AS stem_is_word"
    )
    return (
        vocabulary.join(noun_flags, "word")
        .join(_match_verb_forms(vocabulary), "word", "left")
        .select("*", *morphology_columns)
        .withColumn("stem", coalesce("stem", "word"))
        .join(stem_flags, "stem", "left")
        .fillna(False)
        .selectExpr(
            "word", f"{_LEMMA} AS lemma", "verb", "links AND lemma = verb AS links"
        )
    )


def with_lemmas(
    texts: DataFrame, stop_lemmas: Sequence[str] = STOP_LEMMAS
) -> DataFrame:
    """Add ``lemmas``, the lemmatised nouns and verbs of ``question`` in order. Requires a unique ``id`` per row."""
    tokens = regexp_extract_all(
        lower(_normalize_unicode("NFKC", "question")),
        lit(r"[\p{L}\p{N}][\p{L}\p{N}-]*"),
        0,
    )
    exploded = texts.select("id", tokens.alias("words")).selectExpr(
        "*", "posexplode_outer(words) AS (place, word)"
    )
    neighbours = alias_columns(
        last_word="get(words, place - 1)", next_word="get(words, place + 1)"
    )
    words = materialize(exploded.select("id", "place", "word", *neighbours))
    analysed = join_dimension(
        words, materialize(analyse_words(words)), "word", spread_by="id"
    )

    # Prefer the verb lemma after a connective form: 줄 means "queue" in 급식 줄, but "give" in 들어 줄.
    follows_connective = lag("links").over(Window.partitionBy("id").orderBy("place"))
    lemmas_per_text = (
        analysed.withColumn(
            "lemma", coalesce(when(follows_connective, col("verb")), "lemma")
        )
        .where(
            ~col("lemma").isin(*STOP_WORDS, *stop_lemmas)
            & ~col("word").isin(STOP_WORDS)
        )
        .groupBy("id")
        .agg(
            *alias_columns(
                lemmas="sort_array(collect_list(struct(place, lemma))).lemma"
            )
        )
    )
    return texts.join(lemmas_per_text, "id", "left").withColumn(
        "lemmas", expr("coalesce(lemmas, array())")
    )


def question_lemmas(
    spark: SparkSession, source_dir: str, stop_lemmas: Sequence[str] = STOP_LEMMAS
) -> DataFrame:
    """Lemmatise the nouns and verbs of each distinct question text, excluding stop words."""
    texts = with_lemmas(
        distinct_texts(Exports(spark, source_dir)["questions"]), stop_lemmas
    )
    return texts.selectExpr(
        "question", "lemmas", "array_join(lemmas, ' ') AS processed"
    )
