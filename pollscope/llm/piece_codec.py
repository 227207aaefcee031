"""SentencePiece encoding (backed by the ``tokenizers`` library) and decoding. Neither requires a shuffle."""

import os
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from pollscope.llm.batches import (
    BatchTransform,
    WordCache,
    to_list_array,
    make_batch_udf,
    lengths_to_offsets,
    sanitize_utf8,
)
from pollscope.llm.corpus import with_struct_fields
from pollscope.llm.piece_model import (
    BYTE,
    CONTROL,
    WORD_BOUNDARY_MARKER,
    UNKNOWN,
    PieceModel,
    PreTokenizer,
)

NUM_THREADS = 2

_WORDS_PER_SEQUENCE = 256
# SentencePiece replaces each invalid UTF-8 byte with its own U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _flatten(lists: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int32)


class _Encoder:
    """Encodes each distinct pre-token once and checks its ids against the SentencePiece reference encoder."""

    def __init__(self, model: PieceModel, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._processor = model.processor()
        self._pre_tokenize, self._cache = PreTokenizer(model), WordCache(
            self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.StructArray:
        words = words.to_pylist()
        sequences = [
            words[start : start + _WORDS_PER_SEQUENCE]
            for start in range(0, len(words), _WORDS_PER_SEQUENCE)
        ]
        encodings = self._tokenizer.encode_batch(
            sequences, is_pretokenized=True, add_special_tokens=False
        )
        sequence_offsets = (
            np.arange(len(encodings)).repeat(list(map(len, encodings)))
            * _WORDS_PER_SEQUENCE
        )
        tokens_per_word = np.bincount(
            sequence_offsets + _flatten(encoding.word_ids for encoding in encodings),
            minlength=len(words),
        )
        ids = to_list_array(
            pa.array(_flatten(encoding.ids for encoding in encodings)),
            lengths_to_offsets(tokens_per_word),
        )
        expected = pa.array(self._processor.encode(words, num_threads=1), ids.type)
        is_mismatch = (
            [False] * len(words)
            if ids.equals(expected)
            else [a != b for a, b in zip(ids, expected, strict=True)]
        )
        return pa.StructArray.from_arrays(
            [ids, pa.array(is_mismatch, pa.bool_())], ["ids", "differs"]
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        words = self._pre_tokenize(texts)
        ids, is_mismatch = self._cache(words.distinct).flatten()
        return (
            words.concatenated(ids),
            words.sums(is_mismatch.to_numpy(zero_copy_only=False)) == 0,
        )


class _Decoder:
    """Decodes token ids to text by concatenating the bytes of their pieces."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes.fromhex(piece[3:5])
            return (
                {CONTROL: "", UNKNOWN: model.unknown_surface}
                .get(piece_type, piece.replace(WORD_BOUNDARY_MARKER, " "))
                .encode()
            )

        # A text's first piece is looked up in the second half of the table, which omits the marker added by encoding.
        strip_prefix = model.adds_prefix or model.squeezes_spaces
        leading_pieces = [
            piece.removeprefix(WORD_BOUNDARY_MARKER) if strip_prefix else piece
            for piece in model.pieces
        ]
        self._surfaces = pa.array(
            map(piece_to_bytes, model.pieces + leading_pieces, 2 * model.kinds),
            pa.binary(),
        )
        self._is_visible = np.array(model.kinds) != CONTROL
        self._unknown = model.kinds.index(UNKNOWN)

    def __call__(self, lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._is_visible)
        offsets = lengths_to_offsets(lists.value_lengths().fill_null(0))
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        text_bytes = pc.binary_join(
            to_list_array(self._surfaces.take(ids), offsets), b""
        )
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in text_bytes.to_pylist()
            )
            return pa.array(
                text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped
            )


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    threads: int = NUM_THREADS,
) -> DataFrame:
    """Tokenize each text in full, adding its piece ``ids``, ``n_tokens`` and two validation columns.

    ``has_parity`` is true if SentencePiece produces the same ids for every pre-token. ``round_trips`` is true if decoding
    the ids reproduces the text, which fails when normalisation is lossy or the text contains the marker U+2581. A null
    or empty text has no ids. Rows are processed independently, and existing columns with these four names are replaced.
    """
    tokenizer_json = model.tokenizer().to_str()

    def make_transform() -> BatchTransform:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        encode = _Encoder(model, tokenizer_json)
        decode = _Decoder(model)

        def encode_batch(texts: pa.Array) -> list:
            ids, has_parity = encode(texts)
            return [
                ids,
                ids.value_lengths().cast(pa.int64()),
                has_parity,
                pc.equal(decode(ids), texts),
            ]

        return encode_batch

    output_schema = (
        "ids array<int>, n_tokens bigint, has_parity boolean, round_trips boolean"
    )
    return with_struct_fields(
        docs, make_batch_udf(make_transform, output_schema)(sanitize_utf8(text_column))
    )


def decode_ids(df: DataFrame, model: PieceModel, ids_column: str = "ids") -> DataFrame:
    """Decode each row's token ids to text, adding or replacing the ``decoded`` column.

    A null or empty array decodes to an empty string. Control pieces are skipped, null and out-of-vocabulary ids decode
    as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """

    def make_transform() -> BatchTransform:
        decode = _Decoder(model)
        return lambda lists: [decode(lists)]

    return with_struct_fields(
        df,
        make_batch_udf(make_transform, "decoded string")(
            col(ids_column).cast("array<bigint>")
        ),
    )
