"""Compare encoding, decoding and token counts with the SentencePiece reference implementation on full texts."""

import random

import pytest
import sentencepiece

from pollscope.llm import queries
from pollscope.llm.piece_codec import decode_ids, encode_texts
from pollscope.llm.piece_model import BPE, NORMAL, UNIGRAM, PieceModel
from pollscope.llm.token_counts import with_token_counts
from pollscope.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    make_docs,
    build_model_proto,
)

MODELS = [
    "bpe",
    "bpe with own pieces",
    "unigram",
    "unigram without bytes",
    "unigram with character map",
]
WHITESPACE_TEXTS = ["a" + " " * count + "the end" + " " * count for count in range(70)]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices("ab e th▁\n.1é한😀ｆ①<>s", k=40))
    for seed in range(150)
]


def processor(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def texts(documents):
    return [
        *EDGE_CASE_TEXTS,
        *WHITESPACE_TEXTS,
        *RANDOM_TEXTS,
        "[sep]the[sep] [sep]",
        "unbroken" * 5_000,
        *documents.text[:60],
    ]


@pytest.fixture(scope="module")
def models(pieces):
    """Build the test models. Unigram scores are multiples of 1/16 so float32 and float64 sums are identical."""
    scores = {
        piece: round(score * 16) / 16
        for piece, score in pieces.unigram_scores().items()
    }
    nfkc = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    return {
        "bpe": pieces,
        "bpe with own pieces": PieceModel.parse(
            build_model_proto(pieces.scores_of(NORMAL), BPE, False, False, ["[sep]"])
        ),
        "unigram": PieceModel.parse(build_model_proto(scores, UNIGRAM)),
        "unigram without bytes": PieceModel.parse(
            build_model_proto(scores, UNIGRAM, False, True, ["[sep]"])
        ),
        "unigram with character map": PieceModel.parse(
            build_model_proto(scores, UNIGRAM, True, True, normaliser=nfkc)
        ),
    }


@pytest.mark.parametrize("name", MODELS)
def test_token_ids_and_decoded_texts_match_sentencepiece(spark, texts, models, name):
    model = models[name]
    expected = processor(model).encode([text or "" for text in texts])
    actual = collect_sorted_by_id(
        decode_ids(encode_texts(make_docs(spark, texts), model), model)
    )
    assert list(map(list, actual.ids)) == expected
    assert list(actual.decoded) == list(map(processor(model).decode, expected))
    assert actual.has_parity.all() and list(actual.n_tokens) == list(map(len, expected))
    assert list(actual.round_trips) == list(actual.decoded == actual.text.fillna(""))


@pytest.mark.parametrize("name", MODELS)
def test_token_counts_match_encoded_length(spark, texts, models, name):
    expected = processor(models[name]).encode([text or "" for text in texts])
    assert column(
        with_token_counts(make_docs(spark, texts), models[name]), "n_tokens"
    ) == list(map(len, expected))


def test_shared_forward_scores_match_full_text_viterbi(spark, documents, pieces):
    scores = pieces.unigram_scores()
    texts = [text.replace("\n", " ") for text in documents.text[:20]]
    expected = []
    for text in texts:
        normalised, best_paths = "▁" + text.replace(" ", "▁"), [(0.0, 0)]
        for end in range(1, len(normalised) + 1):
            starts = [
                start
                for start in range(max(end - 16, 0), end)
                if normalised[start:end] in scores
            ]
            best_paths.append(
                max(
                    (
                        best_paths[start][0] + scores[normalised[start:end]],
                        best_paths[start][1] + 1,
                    )
                    for start in starts
                )
            )
        expected.append((pytest.approx(best_paths[-1][0]), best_paths[-1][1]))
    actual = collect_sorted_by_id(with_token_counts(make_docs(spark, texts), pieces))
    assert (
        list(zip(actual.unigram_score, actual.n_unigram_tokens, strict=True))
        == expected
    )


def test_parity_check_detects_incorrectly_rebuilt_backend(spark, pieces):
    corrupted_model = PieceModel(
        **vars(pieces) | {"scores": [-score for score in pieces.scores]}
    )
    assert column(
        encode_texts(
            make_docs(spark, ["", "a", "nevertheless unquestionably"]), corrupted_model
        ),
        "has_parity",
    ) == [
        True,
        True,
        False,
    ]


def test_decode_handles_null_control_and_invalid_ids(spark, pieces):
    word_id = pieces.pieces.index("▁the")
    lead_byte_id = pieces.pieces.index("<0xE2>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, lead_byte_id, lead_byte_id, word_id],
        [word_id, None, -1, 10**9],
    ]
    actual = column(
        decode_ids(
            create_local_dataframe(
                spark, enumerate(id_lists), "doc_id bigint, ids array<int>"
            ),
            pieces,
        ),
        "decoded",
    )
    assert actual == ["", "", "the the", "the�� the", "the" + 3 * " ⁇ "]
    assert actual[2:4] == processor(pieces).decode(id_lists[2:4])


def test_corpus_round_trips_with_exact_token_counts(
    spark, source_dir, documents, pieces
):
    encoded = collect_sorted_by_id(queries.piece_encodings(spark, source_dir))
    assert list(map(list, encoded.ids)) == processor(pieces).encode(
        list(documents.text)
    )
    assert encoded.round_trips.all() and encoded.has_parity.all()
    token_counts = collect_sorted_by_id(
        queries.document_token_counts(spark, source_dir)
    )
    assert list(token_counts.n_tokens) == list(encoded.n_tokens)
