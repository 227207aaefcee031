"""Parses a SentencePiece model from its protobuf and rebuilds it with components from the ``tokenizers`` library."""

import math
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from pollscope.llm.batches import Words

WORD_BOUNDARY_MARKER = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Piece type and model type enum values from sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

# A normalizer_spec with no character map, dummy prefix or whitespace removal. Appending it overrides the model's spec.
_NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message: varints as integers, all other values as bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while shift == 0 or message[offset - 1] >= 128:
            value |= (message[offset] & 127) << shift
            offset, shift = offset + 1, shift + 7
        return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary, indexed by piece id, and tokenization settings of a unigram or BPE model."""

    serialized: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a ``.model`` file on the driver, defaulting to the one in the ``TOKENIZER_DIR`` directory."""
        return cls.parse(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialised ``ModelProto``."""
        fields = list(_parse_protobuf_fields(serialized))
        entries = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec = dict(
            _parse_protobuf_fields(
                b"".join(value for field_number, value in fields if field_number == 2)
            )
        )
        normaliser_spec = dict(
            _parse_protobuf_fields(
                b"".join(value for field_number, value in fields if field_number == 3)
            )
        )
        algorithm = trainer_spec.get(3, UNIGRAM)
        whitespace_as_suffix = trainer_spec.get(24)
        escapes_whitespace = normaliser_spec.get(5, True)
        if (
            algorithm not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not escapes_whitespace
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the starts of words are supported."
            )
        return cls(
            serialized,
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            algorithm=algorithm,
            byte_fallback=bool(trainer_spec.get(35)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser_spec.get(2, b""),
            adds_prefix=bool(normaliser_spec.get(3, True)),
            squeezes_spaces=bool(normaliser_spec.get(4, True)),
        )

    def scores_of(self, *piece_types: int) -> dict[str, float]:
        """Return a mapping from piece to score for the given piece types."""
        entries = zip(self.pieces, self.scores, self.kinds, strict=True)
        return {
            piece: score
            for piece, score, piece_type in entries
            if piece_type in piece_types
        }

    def unigram_scores(self) -> dict[str, float]:
        """Return each matchable piece's log probability. BPE models only store ranks, so estimate it with Zipf's law."""
        scores = self.scores_of(NORMAL)
        if self.algorithm == BPE:
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(scores, 1)
            }
        return scores | dict.fromkeys(self.scores_of(USER_DEFINED), 0.0)

    def _merges(self) -> list[tuple[str, str]]:
        """Return all BPE merges of two pieces into a third, highest score first.

        SentencePiece breaks ties with the leftmost merge, which keeps extending one piece, so longer left pieces sort first.
        """
        scores = self.scores_of(NORMAL)
        pairs = [
            (piece[:split_index], piece[split_index:])
            for piece in scores
            for split_index in range(1, len(piece))
        ]
        merges = [
            (left, right) for left, right in pairs if left in scores and right in scores
        ]
        return sorted(
            merges,
            key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0]), -len(pair[1])),
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalised text using the word boundary marker, piece scores and byte fallback."""
        unk_id = self.kinds.index(UNKNOWN)
        if self.algorithm == BPE:
            piece_to_id = {
                piece: piece_id for piece_id, piece in enumerate(self.pieces)
            }
            bpe_options = {
                "unk_token": self.pieces[unk_id],
                "fuse_unk": True,
                "byte_fallback": self.byte_fallback,
            }
            tokenizer = Tokenizer(
                models.BPE(piece_to_id, self._merges(), **bpe_options)
            )
            tokenizer.add_tokens(
                [
                    AddedToken(piece, normalized=False)
                    for piece in self.scores_of(USER_DEFINED)
                ]
            )
        else:
            # The library would match a literal "<s>" or "<0x41>" in the text unless another segmentation scores higher.
            scores = self.unigram_scores()
            special_piece_score = 100 * (min(scores.values()) - UNKNOWN_PENALTY)
            vocab = [
                (piece, scores.get(piece, special_piece_score)) for piece in self.pieces
            ]
            tokenizer = Tokenizer(models.Unigram(vocab, unk_id, self.byte_fallback))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            WORD_BOUNDARY_MARKER, prepend_scheme="never", split=False
        )
        return tokenizer

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        """Build the SentencePiece reference encoder for text that is already normalised."""
        return sentencepiece.SentencePieceProcessor(
            model_proto=self.serialized + _NO_NORMALISATION
        )


class PreTokenizer:
    """Applies the model's normalisation and splits texts before each word, unless a piece can span word boundaries."""

    def __init__(self, model: PieceModel):
        steps = (
            [normalizers.Precompiled(model.character_map)]
            if model.character_map
            else []
        )
        if model.squeezes_spaces:
            steps.append(
                normalizers.Replace(
                    Regex(
                        f"\\A +|(?<= ) +|(?<![ {WORD_BOUNDARY_MARKER}])[ {WORD_BOUNDARY_MARKER}]+\\z"
                    ),
                    "",
                )
            )
        self._normaliser = normalizers.Sequence(steps) if steps else None
        self._prefix = " " if model.adds_prefix else ""
        self._cuts = not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in model.scores_of(NORMAL, USER_DEFINED)
        )

    def __call__(self, texts: pa.Array) -> Words:
        if self._normaliser:
            texts = pa.array(
                map(self._normaliser.normalize_str, texts.to_pylist()), pa.string()
            )
        texts = pc.replace_substring(texts.cast(pa.string()), WORD_BOUNDARY_MARKER, " ")
        texts = pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", self._prefix), texts, ""
        )
        _, text_offsets, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(text_offsets, np.int32, len(texts) + 1)
        is_word_start = np.zeros(text_offsets[-1] + 1, bool)
        if self._cuts:
            is_space = np.frombuffer(data_buffer, np.uint8, text_offsets[-1]) == ord(
                " "
            )
            is_word_start[1:-1] = is_space[1:] > is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
        )
        return Words.of(words, np.searchsorted(word_offsets, text_offsets))
