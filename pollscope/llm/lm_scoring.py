"""Trains the attention model on a corpus and scores every document with it.

Training is data-parallel. Documents are hashed into a few phases. In each phase, every task trains a model replica on
its partition, and Spark averages the replicas' parameters. Every training token is used once per epoch.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from pollscope.functions import alias_columns
from pollscope.llm.attention import AttentionModel
from pollscope.llm.batches import (
    BatchTransform,
    to_python_strings,
    make_batch_udf,
    lengths_to_offsets,
    sanitize_utf8,
    iter_slices,
)
from pollscope.llm.corpus import row_key, stored
from pollscope.llm.piece_model import PieceModel
from pollscope.llm.word_model import (
    COMMON_WORDS,
    CommonWordScorer,
    count_words,
    split_lowercase_words,
    unigram_scores,
)
from pollscope.operators.joins import join_large

# (fraction of documents, learning rate) for each phase. Replicas diverge fastest early in training, so the first
# phases are short.
TRAINING_PHASES = ((0.02, 0.02), (0.08, 0.02), (0.3, 0.01), (0.6, 0.005))
# Parameters are averaged in fixed point, which makes the result independent of task completion order.
_FIXED_POINT_SCALE = 2**16

# (flattened token ids, document offsets) for each slice of documents.
_Slices = Iterator[tuple[np.ndarray, np.ndarray]]


def _token_id_dtype(vocab_size: int) -> np.dtype:
    return np.dtype("<u2" if vocab_size <= 2**16 else "<u4")


def _make_subword_encoder(piece_model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes each word as a list of subword ids."""
    list_type = pa.list_(pa.from_numpy_dtype(_token_id_dtype(len(piece_model.pieces))))
    processor = piece_model.processor()
    return lambda words: pa.array(
        processor.encode(
            [" " + word for word in to_python_strings(words)], num_threads=1
        ),
        list_type,
    )


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.values.to_numpy()
    offsets = pa.py_buffer(id_lists.offsets.to_numpy() * ids.itemsize)
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, offsets, pa.py_buffer(ids)]
    )


def _extract_text_features(
    text_column: str, piece_model: PieceModel, scorer: CommonWordScorer
) -> Column:
    """Extract the features for both models in one pass: the packed ``ids`` and the output fields of ``scorer``.

    Common words are encoded once for all tasks, so a single lookup returns both a word's count and its ids.
    """
    common_ids = _make_subword_encoder(piece_model)(scorer.words)

    def make_transform() -> BatchTransform:
        encode = _make_subword_encoder(piece_model)

        def extract_batch(texts: pa.Array) -> list:
            words = split_lowercase_words(texts)
            vocab_indices = scorer.places(words)
            is_rare = vocab_indices < 0
            ids = pa.concat_arrays([common_ids, encode(words.distinct.filter(is_rare))])
            ids = ids.take(
                np.where(is_rare, len(common_ids) + is_rare.cumsum() - 1, vocab_indices)
            )
            return [
                _pack_token_ids(words.concatenated(ids)),
                *scorer(words, vocab_indices),
            ]

        return extract_batch

    return make_batch_udf(make_transform, f"ids binary, {CommonWordScorer.FIELDS}")(
        sanitize_utf8(text_column)
    )


def _unpack_token_ids(
    packed: pa.Array, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    buffers = packed.to_pylist()
    id_dtype = _token_id_dtype(vocab_size)
    return (
        np.frombuffer(b"".join(buffers), id_dtype),
        lengths_to_offsets(list(map(len, buffers))) // id_dtype.itemsize,
    )


def _sum_over_partitions(
    tokenized_df: DataFrame,
    vector_size: int,
    vocab_size: int,
    partition_fn: Callable[[_Slices], np.ndarray],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's (ids, offsets) slices and sum the resulting integer vectors."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(
            _unpack_token_ids(packed, vocab_size)
            for packed in iter_slices(batch[0] for batch in batches)
        )
        indices = np.flatnonzero(values)
        yield pa.record_batch({"slot": indices, "value": values[indices]})

    partials_df = tokenized_df.select("ids").mapInArrow(
        map_partition, "slot bigint, value bigint"
    )
    sums = (
        partials_df.groupBy("slot")
        .agg(F.sum(col("value").cast("decimal(20)")).cast("double").alias("sum"))
        .toArrow()
    )
    return np.bincount(
        sums["slot"].to_numpy(), sums["sum"].to_numpy(), vector_size
    ).astype(float)


def _train_phase(
    model: AttentionModel, tokenized_df: DataFrame, learning_rate: float, seed: int
) -> AttentionModel:
    """Train one replica per partition and average their parameters, weighted by token count."""

    def train_replica(slices: _Slices) -> np.ndarray:
        replica = replace(model, parameters=model.parameters.copy())
        num_tokens = replica.train(slices, learning_rate, seed)
        return (
            np.append(
                np.rint(replica.parameters * _FIXED_POINT_SCALE), _FIXED_POINT_SCALE
            ).astype(np.int64)
            * num_tokens
        )

    sums = _sum_over_partitions(
        tokenized_df, len(model.parameters) + 1, model.end, train_replica
    )
    return (
        replace(model, parameters=(sums[:-1] / sums[-1]).astype(np.float32))
        if sums[-1]
        else model
    )


def train_attention_model(
    tokenized_df: DataFrame, vocab_size: int, epochs: int = 1, seed: int = 0
) -> AttentionModel:
    """Fit the model to the packed subword ids in the ``ids`` column. Empty input returns the untrained model."""

    def count_pieces(slices: _Slices) -> np.ndarray:
        counts = np.zeros(vocab_size + 1, np.int64)
        for ids, offsets in slices:
            counts += np.append(
                np.bincount(ids, minlength=vocab_size), len(offsets) - 1
            )
        return counts

    model = AttentionModel.untrained(
        _sum_over_partitions(tokenized_df, vocab_size + 1, vocab_size, count_pieces),
        seed,
    )
    phase_boundaries = np.cumsum([fraction for fraction, _ in TRAINING_PHASES])[
        :-1
    ].tolist()
    for epoch in range(epochs):
        hash_fraction = pmod(xxhash64("ids", lit(seed + epoch)), 2**20) / 2**20
        phase = sum(
            (hash_fraction >= boundary).cast("int") for boundary in phase_boundaries
        )
        for phase_index, (_, learning_rate) in enumerate(TRAINING_PHASES):
            model = _train_phase(
                model,
                tokenized_df.filter(phase == phase_index),
                learning_rate,
                seed + epoch,
            )
    return model


def attention_score(model: AttentionModel, ids: Column) -> Column:
    """Return each document's log10 probability under the model, given its packed subword ids."""

    def score_batch(packed: pa.Array) -> list[np.ndarray]:
        return [model.score(*_unpack_token_ids(packed, model.end))]

    return make_batch_udf(lambda: score_batch, "score double")(ids)["score"]


def score_documents(
    docs: DataFrame,
    piece_model: PieceModel,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    epochs: int = 1,
    seed: int = 0,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, then score the full text of every row.

    Returns the id, ``held_out``, the attention model's log10 probability ``score`` and ``n_pieces``, and a word unigram
    baseline's ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``. A null or empty text contains only the end
    token. Duplicate rows are kept in both training and the output, other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    held_out = coalesce(held_out, lit(False))
    word_counts = count_words(docs.filter(~held_out), text_column)
    features = _extract_text_features(
        text_column, piece_model, CommonWordScorer(word_counts, common_words)
    )
    features_df = docs.select(
        *alias_columns(
            key=row_key(id_column, text_column), held_out=held_out, words=features
        )
    )
    tokenized_df = stored(
        features_df.select("key", "held_out", "words.*"), "subword_ids"
    )
    model = train_attention_model(
        tokenized_df.filter("NOT held_out"), len(piece_model.pieces), epochs, seed
    )
    n_pieces = f"length(ids) div {_token_id_dtype(model.end).itemsize} + 1"
    scored_df = tokenized_df.select(
        "key",
        "held_out",
        *alias_columns(score=attention_score(model, col("ids")), n_pieces=n_pieces),
    )
    return join_large(
        scored_df, unigram_scores(tokenized_df, word_counts), "key"
    ).select(
        col("key.id").alias(id_column),
        "held_out",
        "n_tokens",
        "n_known",
        lit(word_counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_pieces",
    )
