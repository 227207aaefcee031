"""Smoothed unigram word model, used as the baseline for language model scores."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, log2, octet_length

from pollscope.functions import alias_columns
from pollscope.llm.batches import (
    Words,
    to_list_array,
    find_word_indices,
    sanitize_utf8,
    iter_slices,
)
from pollscope.llm.corpus import stored
from pollscope.operators.joins import join_dimension

SMOOTHING = 0.5
# The most frequent short words are shipped in the task closure (a few megabytes at most). The rest need a join.
COMMON_WORDS = 200_000
_COMMON_WORD_BYTES = 32
_BANDS_PER_DOUBLING = 64
_MAX_BUFFERED_COUNTS = 1_000_000


@dataclass(frozen=True)
class WordCounts:
    """The ``count`` of each ``word`` in the training corpus, including one end token per text."""

    table: DataFrame
    texts: int
    tokens: int
    distinct: int


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts into words."""
    return Words.split(pc.ascii_lower(texts))


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for one partition. The empty string represents the end token."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            sums.select(["word", "count_sum"])
            .rename_columns(["word", "count"])
            .to_batches(2**16)
        )

    buffer = []
    for texts in iter_slices(batch[0] for batch in batches):
        words = split_lowercase_words(texts)
        counts = np.append(
            np.bincount(words.index, minlength=len(words.distinct)), len(texts)
        )
        buffer.append(
            pa.table(
                {
                    "word": pa.concat_arrays([words.distinct, pa.array([""])]),
                    "count": counts,
                }
            )
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def count_words(docs_df: DataFrame, text_column: str = "text") -> WordCounts:
    """Count words over the full text of every document, treating null as empty."""
    partial_counts_df = docs_df.select(sanitize_utf8(text_column)).mapInArrow(
        _count_partition_words, "word string, count bigint"
    )
    # Each task has already aggregated its counts, so repartition first to skip a redundant map-side aggregation.
    counts_df = stored(
        partial_counts_df.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        "word_counts",
    )
    totals = counts_df.selectExpr(
        "sum(if(word = '', count, 0))", "sum(count)", "count(*)"
    ).first()
    return WordCounts(counts_df, *(total or 0 for total in totals))


class CommonWordScorer:
    """Scores frequent words map-side and emits the ``rare`` ones for a downstream join."""

    FIELDS = "n_words bigint, common_sum double, n_rare bigint, rare array<string>"

    def __init__(self, counts: WordCounts, limit: int = COMMON_WORDS):
        short_words_df = counts.table.filter(octet_length("word") <= _COMMON_WORD_BYTES)
        # Find the frequency cutoff from a fine-grained histogram of the counts to avoid sorting the vocabulary.
        band = floor(log2("count") * _BANDS_PER_DOUBLING)
        band_sizes = dict(
            sorted(short_words_df.groupBy(band).count().collect(), reverse=True)
        )
        bands_within_limit = [
            band_id
            for band_id, total in zip(
                band_sizes, accumulate(band_sizes.values()), strict=True
            )
            if total <= limit
        ]
        common_words = short_words_df.filter(
            band >= min(bands_within_limit, default=64 * _BANDS_PER_DOUBLING)
        ).toArrow()
        self.words = common_words["word"].combine_chunks()
        # Missing words have index -1, which selects the trailing zero and adds nothing to the score.
        self._logs = np.append(
            np.log10(common_words["count"].to_numpy() + SMOOTHING), 0.0
        )

    def places(self, words: Words) -> np.ndarray:
        """Return the index of each distinct word in the common vocabulary, or -1 if it is missing."""
        return find_word_indices(self.words, words.distinct)

    def __call__(self, words: Words, places: np.ndarray) -> list:
        rare = words.only(places < 0)
        rare_lists = to_list_array(rare.distinct.take(rare.index), rare.offsets)
        return [
            np.diff(words.offsets),
            words.sums(self._logs[places]),
            np.diff(rare.offsets),
            rare_lists,
        ]


def unigram_scores(partial_scores_df: DataFrame, counts: WordCounts) -> DataFrame:
    """Compute ``n_tokens``, ``n_known`` and ``base_score`` per ``key`` from ``CommonWordScorer`` output.

    The score is the text's log10 probability. All out-of-vocabulary words share one extra vocabulary entry.
    """
    rare_words_df = partial_scores_df.select("key", explode("rare").alias("word"))
    gain_sql = f"log10(count + {SMOOTHING}) - log10({SMOOTHING})"
    matched_df = join_dimension(rare_words_df, counts.table, "word", spread_by="key")
    rare_stats_df = matched_df.groupBy("key").agg(
        *alias_columns(hits="count(*)", gain=f"sum({gain_sql})")
    )
    text_stats_df = partial_scores_df.groupBy("key").agg(
        *alias_columns(
            copies="count(*)",
            n_words="max(n_words)",
            common_sum="max(common_sum)",
            n_rare="max(n_rare)",
        )
    )
    smoothed_total = counts.tokens + SMOOTHING * (counts.distinct + 1)
    rare_sum_sql = f"n_rare * log10({SMOOTHING}) + coalesce(gain / copies, 0)"
    return text_stats_df.join(rare_stats_df, "key", "left").selectExpr(
        "key",
        "n_words + 1 AS n_tokens",
        f"n_words - n_rare + coalesce(hits div copies, 0) + {int(counts.texts > 0)} AS n_known",
        f"common_sum + {rare_sum_sql} + log10({counts.texts + SMOOTHING}) - (n_words + 1) * log10({smoothed_total}) AS base_score",
    )
