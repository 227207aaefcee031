"""Word-level language identification with support for code-switched text."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    struct,
    substring,
    when,
    xxhash64,
)

from pollscope.functions import alias_columns
from pollscope.llm.batches import (
    SLICE_BYTES,
    BatchTransform,
    WordCache,
    Words,
    to_list_array,
    make_batch_udf,
    sanitize_utf8,
    segment_sums,
)
from pollscope.llm.corpus import with_struct_fields
from pollscope.llm.crf import WordTagger, extract_letters
from pollscope.operators.sampling import sample_per_group
from pollscope.session import materialize

UNDETERMINED = "und"
SAMPLE_TEXTS = 4_000
SAMPLE_CHARS = 1_000
# Minimum fraction of a text's words for a language to count as clearly dominant.
MIN_SCORE = 0.55

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<first_word int, words int, lang string>>"


def fit_language_tagger(
    docs_df: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
    sample_chars: int = SAMPLE_CHARS,
    seed: int = 0,
) -> WordTagger | None:
    """Fit a tagger on rows with a language label and at least one letter. Return None if there are no such rows.

    Training data is capped at ``sample_texts`` distinct texts, split evenly across languages with at least one per
    language. Each text contributes an excerpt of up to ``sample_chars`` characters from a pseudorandom offset.
    """
    text = regexp_replace(sanitize_utf8(text_column), r"\A\PL+", "")
    start = pmod(xxhash64(text), greatest(length(text) - sample_chars + 1, lit(1))) + 1
    candidate = substring(text, start.cast("int"), sample_chars)
    excerpt = when(candidate.rlike(r"\pL"), candidate).otherwise(
        substring(text, 1, sample_chars)
    )
    columns = alias_columns(
        lang=col(lang_column).cast("string"),
        digest=xxhash64(text_column),
        excerpt=excerpt,
    )
    labelled_df = docs_df.filter(
        col(lang_column).isNotNull() & col(text_column).rlike(r"\pL")
    ).select(*columns)
    # Sample distinct digests so that duplicates count once and only the sampled texts are shuffled and collected.
    digests_df = materialize(labelled_df.select("lang", "digest").distinct())
    num_langs = digests_df.select("lang").distinct().count()
    sampled_df = sample_per_group(
        digests_df,
        "digest",
        max(sample_texts // max(num_langs, 1), 1),
        seed,
        by=["lang"],
    )
    sample_rows = (
        labelled_df.join(broadcast(sampled_df), ["lang", "digest"], "semi")
        .distinct()
        .collect()
    )

    texts_by_lang = defaultdict(list)
    for row in sorted(sample_rows):
        texts_by_lang[row.lang].append(row.excerpt)
    return WordTagger.fit(texts_by_lang, seed) if texts_by_lang else None


def _spans(
    labels: np.ndarray, offsets: np.ndarray, languages: pa.Array
) -> pa.ListArray:
    """Run-length encode each text's word labels into language spans."""
    is_start = np.diff(labels, prepend=-1, append=-1) != 0
    is_start[offsets] = True
    bounds = np.flatnonzero(is_start)
    starts = bounds[:-1]
    span_offsets = np.searchsorted(bounds, offsets)
    first_words = starts - offsets[:-1].repeat(np.diff(span_offsets))
    columns = [
        first_words.astype(np.int32),
        np.diff(bounds).astype(np.int32),
        languages.take(labels[starts]),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["first_word", "words", "lang"]),
        span_offsets,
    )


def _make_tagging_transform(tagger: WordTagger) -> BatchTransform:
    num_langs = len(tagger.languages)
    languages = pa.array([*tagger.languages, UNDETERMINED])

    def compute_emissions(words: pa.Array) -> pa.Array:
        """Return each word's emission potentials, or all zeros for a word without letters."""
        letters = extract_letters(words)
        emissions = (
            tagger.weights(letters)
            * (pc.binary_length(letters).to_numpy() > 0)[:, None]
        )
        return pa.FixedSizeListArray.from_arrays(
            emissions.astype(np.float32).ravel(), num_langs
        )

    cache = WordCache(compute_emissions)

    def tag_batch(texts: pa.Array) -> list:
        words = Words.split(texts)
        emissions = cache(words.distinct).flatten().to_numpy().reshape(-1, num_langs)
        words = words.only(emissions[:, 0] > 0)
        probabilities = tagger.probabilities(
            emissions.take(words.index, axis=0), words.offsets
        )
        word_counts = np.diff(words.offsets)
        lang_scores = (
            segment_sums(probabilities, words.offsets)
            / np.maximum(word_counts, 1)[:, None]
        )
        predicted_labels = np.where(
            word_counts > 0, lang_scores.argmax(axis=1), num_langs
        )
        spans = _spans(probabilities.argmax(axis=1), words.offsets, languages)
        return [
            languages.take(predicted_labels),
            lang_scores.max(axis=1).round(9),
            spans,
        ]

    return tag_batch


def _predict_language(tagger: WordTagger | None, text_column: str) -> Column:
    if tagger is None:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
    # Memory use scales with words times languages, so use smaller slices when there are more languages.
    slice_bytes = 4 * SLICE_BYTES // max(len(tagger.languages), 4)
    return make_batch_udf(
        lambda: _make_tagging_transform(tagger), _PREDICTION_SCHEMA, slice_bytes
    )(sanitize_utf8(text_column))


def with_languages(
    docs_df: DataFrame, tagger: WordTagger | None, text_column: str = "text"
) -> DataFrame:
    """Add the dominant language ``lang_pred``, its ``score`` and ``lang_spans``, using only each row's full text.

    The score is the expected fraction of words in the dominant language; ties are broken alphabetically. Spans are
    runs of words in one language and count only words containing a letter. The result is ``und`` with score 0 if the
    text is null or has no letters, or if ``tagger`` is None. Rows are processed independently. Existing columns with
    the same names are replaced.
    """
    return with_struct_fields(docs_df, _predict_language(tagger, text_column))


def filter_by_language_score(
    docs_df: DataFrame,
    tagger: WordTagger | None,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows whose dominant language scores at least ``min_score``, with columns unchanged.

    If ``tagger`` is None, return all rows whose text contains a letter.
    """
    if tagger is None:
        return docs_df.filter(col(text_column).rlike(r"\pL"))
    return docs_df.filter(_predict_language(tagger, text_column)["score"] >= min_score)
