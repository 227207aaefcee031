import zlib
from itertools import product

import numpy as np
import pytest

from pollscope.llm import queries
from pollscope.llm.corpus import read_table
from pollscope.llm.crf import forward_backward
from pollscope.llm.language_id import (
    fit_language_tagger,
    filter_by_language_score,
    with_languages,
)
from tests.llm.support import collect_sorted_by_id, make_docs
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def tagger(spark, source_dir):
    return fit_language_tagger(
        read_table(spark, source_dir, "documents").filter("doc_id < 700")
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    weights = rng.random((9, 3))
    transitions = rng.random((3, 3))
    offsets = np.array([0, 5, 5, 6, 9])
    expected_marginals = np.zeros((9, 3))
    expected_pairwise = np.zeros((3, 3))
    for start, end in ((0, 5), (5, 6), (6, 9)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        path_weights = weights[np.arange(start, end), paths].prod(axis=1)
        path_weights *= transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        for path, probability in zip(
            paths, path_weights / path_weights.sum(), strict=True
        ):
            expected_marginals[np.arange(start, end), path] += probability
            np.add.at(expected_pairwise, (path[:-1], path[1:]), probability)
    actual_marginals, actual_pairwise = forward_backward(weights, offsets, transitions)
    assert np.allclose(actual_marginals, expected_marginals) and np.allclose(
        actual_pairwise, expected_pairwise
    )


def test_evidence_propagates_across_chunks_with_near_identity_transitions():
    weights = np.ones((1_000, 2))
    weights[0], weights[-1] = [3, 1], [2, 1]
    marginals, _ = forward_backward(weights, np.array([0, 1_000]), np.eye(2) + 1e-15)
    assert np.allclose(marginals, [6 / 7, 1 / 7])


def test_predicts_language_of_held_out_documents(spark, source_dir, documents):
    actual = collect_sorted_by_id(queries.document_languages(spark, source_dir))
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in documents.index
    ]
    assert (actual.lang_pred == documents.lang)[actual.held_out].mean() >= 0.97
    assert actual.score.between(0, 1).all()


def test_detects_language_spans_in_mixed_language_text(spark, documents, tagger):
    held_out = collect_sorted_by_id(
        with_languages(make_docs(spark, documents.text[700:]), tagger)
    )
    correct = held_out[held_out.lang_pred == documents.lang[700:].values]
    monolingual = (
        correct[(correct.score > 0.99) & (correct.text.str.len() > 1_000)]
        .groupby("lang_pred")
        .text.first()
    )
    words = {
        lang: [word for word in text.split() if word.isalpha()]
        for lang, text in monolingual.items()
    }
    mixed_text = " ".join(
        words["de"][:20]
        + ["42"]
        + words["fr"][:40]
        + words["en"][:25]
        + words["es"][:15]
    )
    docs = make_docs(spark, [mixed_text, " ".join(words["es"]), None, "", "123 ... ́"])
    actual = collect_sorted_by_id(with_languages(docs, tagger))
    assert [(span["lang"], span["first_word"]) for span in actual.lang_spans[0]] == [
        (lang, pytest.approx(start, abs=2))
        for lang, start in [("de", 0), ("fr", 20), ("en", 60), ("es", 85)]
    ]
    assert list(actual.lang_pred) == ["fr", "es", "und", "und", "und"]
    assert list(actual.score) == pytest.approx([0.4, 1, 0, 0, 0], abs=0.04)
    assert collect_sorted_tuples(filter_by_language_score(docs, tagger), "doc_id") == [
        (1,)
    ]


def test_self_transitions_have_highest_learned_scores(tagger):
    assert list(tagger.transition_scores.argmax(axis=1)) == [0, 1, 2, 3]


def test_fit_is_invariant_to_ids_row_order_and_duplicates(spark, source_dir, tagger):
    docs = (
        read_table(spark, source_dir, "documents")
        .filter("doc_id < 700")
        .select("text", "lang")
    )
    refitted_tagger = fit_language_tagger(docs.union(docs).repartition(5))
    assert np.array_equal(refitted_tagger.feature_weights, tagger.feature_weights)


def test_unlabelled_corpus_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = make_docs(spark, ["some words", "123"]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    assert fit_language_tagger(docs) is None
    assert (
        collect_sorted_tuples(
            with_languages(docs, None), "lang_pred", "score", "lang_spans"
        )
        == [("und", 0, [])] * 2
    )
    assert collect_sorted_tuples(filter_by_language_score(docs, None), "doc_id") == [
        (0,)
    ]
