import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from pollscope.llm import queries
from pollscope.llm.attention import (
    STRIDE,
    WINDOW,
    AttentionModel,
    build_sliding_windows,
)
from pollscope.llm.batches import lengths_to_offsets
from pollscope.llm.lm_scoring import _extract_text_features, score_documents
from pollscope.llm.word_model import CommonWordScorer, count_words
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_docs
from tests.support import collect_sorted_tuples

VOCAB_SIZE = 300


@pytest.fixture(scope="module")
def model():
    untrained = AttentionModel.untrained(
        np.random.default_rng(0).zipf(1.5, VOCAB_SIZE + 1).clip(max=1_000), seed=1
    )
    return replace(untrained, parameters=2 * untrained.parameters.astype(float))


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_scores(texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_metrics(doc_tokens):
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        return (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            pytest.approx(score, rel=1e-10),
        )

    return [compute_metrics(tokens(text)) for text in texts]


def test_sliding_windows_score_each_token_once_within_document_boundaries():
    lengths = [0, 1, STRIDE - 1, STRIDE, 100]
    windows, window_offsets = build_sliding_windows(
        np.arange(sum(lengths)), lengths_to_offsets(lengths), end=-1
    )
    for start, length, window_start, window_end in zip(
        lengths_to_offsets(lengths),
        lengths,
        window_offsets,
        window_offsets[1:],
        strict=False,
    ):
        ids = windows.ids[window_start:window_end]
        is_scored = windows.is_scored[window_start:window_end]
        assert list(ids[:, -STRIDE:][is_scored]) == [*range(start, start + length), -1]
        assert set(ids.ravel()) == {*range(start, start + length), -1}
        assert np.array_equal(ids[1:, : WINDOW - STRIDE], ids[:-1, STRIDE:WINDOW])


def test_model_is_causal_normalised_and_context_dependent(model):
    prefix = np.random.default_rng(2).integers(VOCAB_SIZE, size=STRIDE + 5)
    sequences = np.array([[*prefix, token_id, 7] for token_id in range(VOCAB_SIZE + 1)])
    windows, _ = build_sliding_windows(
        sequences.ravel(),
        lengths_to_offsets([sequences.shape[1]] * len(sequences)),
        model.end,
    )
    log_probs = model.log_probabilities(windows).reshape(len(sequences), -1)
    assert np.ptp(log_probs[:, : len(prefix)], axis=0).max() < 1e-12
    assert np.exp(log_probs[:, len(prefix)]).sum() == pytest.approx(1)
    assert np.ptp(log_probs[:, len(prefix) + 2]) > 0.01


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(3)
    windows, _ = build_sliding_windows(
        rng.integers(20, size=70), np.array([0, 10, 70]), model.end
    )
    gradient = model.gradient(windows)
    for index in np.flatnonzero(gradient)[::13]:
        delta = 1e-6 * (np.arange(len(gradient)) == index)
        perturbed_models = [
            replace(model, parameters=model.parameters + step)
            for step in (delta, -delta)
        ]
        log_prob_plus, log_prob_minus = (
            perturbed.log_probabilities(windows).sum() for perturbed in perturbed_models
        )
        assert gradient[index] == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2e-6, abs=1e-5
        )


@pytest.mark.parametrize("common_words", [0, 30, 10**6])
def test_base_scores_match_reference_for_any_common_word_limit(
    spark, documents, pieces, common_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "long" * 50,
        "LONG" * 50,
        *documents.text[:30],
    ]
    docs = make_docs(spark, texts)
    docs_with_duplicates = docs.union(docs.filter("doc_id < 25"))
    scores = score_documents(
        docs_with_duplicates, pieces, col("doc_id") % 3 == 0, common_words=common_words
    )
    ids = sorted([*range(len(texts)), *range(25)])
    expected = reference_scores(
        [texts[doc_id] for doc_id in ids],
        [texts[doc_id] for doc_id in ids if doc_id % 3],
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            scores, "doc_id", "n_tokens", "n_known", "base_score"
        )
    ] == expected


def test_sample_corpus_is_scored_using_training_fold(spark, source_dir, documents):
    actual = collect_sorted_by_id(queries.document_scores(spark, source_dir))
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in documents.index
    ]
    train_texts = documents.text[~actual.held_out]
    expected = reference_scores(documents.text, train_texts)
    assert (
        list(zip(actual.n_tokens, actual.n_known, actual.base_score, strict=True))
        == expected
    )
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    assert np.isfinite(actual.score).all() and (actual.score < 0).all()


def test_held_out_text_outscores_shuffled_text_and_does_not_leak_into_training(
    spark, documents, pieces
):
    held_out = [text for text in documents.text[900:] if len(text) > 300]
    shuffled = ["".join(random.Random(0).sample(text, len(text))) for text in held_out]
    docs = (
        make_docs(spark, [*documents.text[:400], *held_out, *shuffled])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    actual = collect_sorted_by_id(score_documents(docs, pieces, col("doc_id") >= 400))
    held_out_scores, shuffled_scores = (
        (actual.score / actual.n_pieces).to_numpy()[400:].reshape(2, -1)
    )
    assert (held_out_scores > shuffled_scores).mean() > 0.95 and np.median(
        held_out_scores
    ) > -2.4
    rescored = collect_sorted_by_id(
        score_documents(docs.filter("doc_id < 410"), pieces, col("doc_id") >= 400)
    )
    assert np.allclose(rescored.score, actual.score[:410], rtol=1e-5)


def test_only_rare_words_need_a_join_and_all_words_are_tokenised(spark, pieces):
    texts = [f"word{i} " * (32 + i) for i in range(10)]
    docs = make_docs(spark, [*texts, "word9 unseen word0 word5", None])
    scorer = CommonWordScorer(count_words(docs.filter("doc_id < 10")), limit=8)
    actual = collect_sorted_by_id(
        docs.withColumn("words", _extract_text_features("text", pieces, scorer)).select(
            "doc_id", "words.*"
        )
    )
    assert (
        list(map(len, actual.rare)) == list(actual.n_rare) == [32, 33, *[0] * 8, 2, 0]
    )
    expected = pieces.processor().encode([" word9", " unseen", " word0", " word5"])
    assert (
        list(np.frombuffer(actual.ids[10], "<u2")) == sum(expected, [])
        and actual.ids[11] == b""
    )
