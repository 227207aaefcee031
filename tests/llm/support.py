"""Test helpers for building small corpora and manually serialised SentencePiece models."""

import struct
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pollscope.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, USER_DEFINED
from pollscope.session import create_local_dataframe

# Synthetic inputs covering whitespace variants, non-BMP characters, and text that resembles special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "x",
    "  two  words ",
    "ÉCOLE İstanbul ß\xa0Ω end\x1cof\x85line",
    "😀 𝒳 한국어 日本語のテキスト",
    "\ufeffmark <s> </s> <unk> <0x41> nul\0",
    "12345 !!! ...",
]


def make_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts, with ``doc_id`` starting at 0."""
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> pd.DataFrame:
    """Collect to a pandas DataFrame indexed and sorted by ``id_column``."""
    return df.toArrow().to_pandas().set_index(id_column).sort_index()


def column(df: DataFrame, name: str) -> list:
    """Collect one column as a list, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return _encode_varint(8 * field_number + 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return _encode_varint(8 * field_number) + _encode_varint(value)


def build_model_proto(
    scores: dict[str, float],
    algorithm: int,
    byte_fallback: bool = True,
    remove_extra_whitespaces: bool = False,
    user_defined: Iterable[str] = (),
    normaliser: bytes = b"",
) -> bytes:
    """Build a serialised SentencePiece model protobuf with the given pieces."""
    entries = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    entries += [(piece, 0.0, USER_DEFINED) for piece in user_defined]
    entries += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    entries += [(piece, float(score), NORMAL) for piece, score in scores.items()]
    encoded_pieces = (
        _encode_field(1, piece.encode())
        + _encode_field(2, score)
        + _encode_field(3, piece_type)
        for piece, score, piece_type in entries
    )
    trainer_spec = _encode_field(3, algorithm) + _encode_field(35, byte_fallback)
    normaliser += (
        _encode_field(3, True)
        + _encode_field(4, remove_extra_whitespaces)
        + _encode_field(5, True)
    )
    return (
        b"".join(_encode_field(1, entry) for entry in encoded_pieces)
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normaliser)
    )
