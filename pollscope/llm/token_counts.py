"""Count tokens without materializing the token sequence.

The best segmentation of a prefix is independent of the text after it. Each task therefore inserts its distinct
pre-tokens into a trie, runs the unigram Viterbi forward step once per node, and stores the counts at each terminal.

BPE does not use unigram scores, but its encoding of a prefix also extends the encoding of a shorter prefix, by the only
piece that BPE would leave unmerged next to the previous piece (Berglund and van der Merwe 2023). The same traversal
evaluates this recurrence, so counts are exact for both model types.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pollscope.llm.batches import (
    BatchTransform,
    WordCache,
    to_python_strings,
    make_batch_udf,
    sanitize_utf8,
)
from pollscope.llm.corpus import with_struct_fields
from pollscope.llm.piece_model import (
    BPE,
    WORD_BOUNDARY_MARKER,
    UNKNOWN_PENALTY,
    PieceModel,
    PreTokenizer,
)

_WORDS_PER_TRIE = 1_000
_PAIR_CACHE_SIZE = 1_000_000
# Trie nodes map characters to child nodes. This key holds the value of the string that ends at the node.
_TERMINAL = ""
# Sentinel for the last piece of a prefix ending in an out-of-vocabulary character. An empty prefix uses None.
_NO_PIECE = ""


def _build_trie(entries: Iterable[tuple[str, object]]) -> dict:
    root: dict = {}
    for text, value in entries:
        node = root
        for character in text:
            node = node.get(character) or node.setdefault(character, {})
        node[_TERMINAL] = value
    return root


class _TokenCounter:
    """Computes each word's best unigram score, unigram token count, and token count under the model."""

    def __init__(self, model: PieceModel):
        scores = {
            piece.replace(WORD_BOUNDARY_MARKER, " "): score
            for piece, score in model.unigram_scores().items()
        }
        # Cache of piece -> previous piece -> whether BPE leaves the pair unmerged.
        self._follows: dict[str, dict[str | None, bool]] = {
            piece: {} for piece in scores
        }
        self._pairs_asked = 0
        self._pieces = _build_trie(
            (piece, (piece, score, self._follows[piece]))
            for piece, score in scores.items()
        )
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = model.byte_fallback
        self._merger = model.processor() if model.algorithm == BPE else None

    def _stays_apart(self, prev_piece: str | None, piece: str) -> bool:
        self._pairs_asked += 1
        if self._pairs_asked % _PAIR_CACHE_SIZE == 0:
            for pair_cache in self._follows.values():
                pair_cache.clear()
        pair = [
            part.replace(" ", WORD_BOUNDARY_MARKER)
            for part in (prev_piece, piece)
            if part
        ]
        self._follows[piece][prev_piece] = (
            self._merger.encode("".join(pair), out_type=str) == pair
        )
        return self._follows[piece][prev_piece]

    def _unknown_tokens(self, character: str, last_piece: str | None) -> int:
        """Count the tokens added by an unknown character. Without byte fallback, consecutive unknowns share a token."""
        return (
            len(character.encode())
            if self._byte_fallback
            else int(last_piece != _NO_PIECE)
        )

    def _walk(self, words: dict, results: list) -> None:
        """Traverse the word trie depth-first, tracking partial piece matches and the prefix state before each."""
        piece_trie = self._pieces
        is_bpe = self._merger is not None
        stack = [(words, [(piece_trie, (0.0, 0, None, 0, None))])]
        while stack:
            node, active_matches = stack.pop()
            node_score, node_count, node_piece, node_bpe_count, node_bpe_piece = (
                active_matches[-1][1]
            )
            for character, child in node.items():
                if character == _TERMINAL:
                    results[child] = (
                        node_score,
                        node_count,
                        node_bpe_count if is_bpe else node_count,
                    )
                    continue
                best_score = -np.inf
                bpe_piece = _NO_PIECE
                next_matches = []
                for piece_node, prev_state in active_matches:
                    if (piece_node := piece_node.get(character)) is None:
                        continue
                    next_matches.append((piece_node, prev_state))
                    if _TERMINAL in piece_node:
                        piece, piece_score, pair_cache = piece_node[_TERMINAL]
                        prev_score, prev_count, _, prev_bpe_count, prev_bpe_piece = (
                            prev_state
                        )
                        if prev_score + piece_score > best_score:
                            best_score = prev_score + piece_score
                            best_count = prev_count + 1
                            best_piece = piece
                        if is_bpe and not bpe_piece:
                            if (
                                pair_cache[prev_bpe_piece]
                                if prev_bpe_piece in pair_cache
                                else self._stays_apart(prev_bpe_piece, piece)
                            ):
                                bpe_piece, bpe_count = piece, prev_bpe_count + 1
                if node_score + self._unknown_score > best_score:
                    best_score = node_score + self._unknown_score
                    best_piece = _NO_PIECE
                    best_count = node_count + self._unknown_tokens(
                        character, node_piece
                    )
                if not bpe_piece:
                    bpe_count = is_bpe and node_bpe_count + self._unknown_tokens(
                        character, node_bpe_piece
                    )
                next_matches.append(
                    (
                        piece_trie,
                        (best_score, best_count, best_piece, bpe_count, bpe_piece),
                    )
                )
                stack.append((child, next_matches))

    def __call__(self, words: pa.Array) -> pa.Array:
        # Sort so that words with a common prefix end up in the same small trie.
        sorted_indices = pc.sort_indices(words).to_numpy()
        word_stats = np.zeros((len(words), 3))
        for start in range(0, len(words), _WORDS_PER_TRIE):
            chunk_indices = sorted_indices[start : start + _WORDS_PER_TRIE]
            results = [None] * len(chunk_indices)
            self._walk(
                _build_trie(
                    (word, i)
                    for i, word in enumerate(
                        to_python_strings(words.take(chunk_indices))
                    )
                ),
                results,
            )
            word_stats[chunk_indices] = results
        return pa.FixedSizeListArray.from_arrays(word_stats.ravel(), 3)


def with_token_counts(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add the SentencePiece token count (``n_tokens``) and pre-token count (``n_pre_tokens``) of each full text.

    Also adds ``n_unigram_tokens`` and ``unigram_score``, the length and log probability of the most likely segmentation
    under the model's ``unigram_scores``. For a unigram model, this is the actual encoding. Null or empty text has no
    tokens. Rows are processed independently with no shuffle, and existing columns with these names are overwritten.
    """

    def build_transform() -> BatchTransform:
        pre_tokenize = PreTokenizer(model)
        get_word_stats = WordCache(_TokenCounter(model))

        def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
            words = pre_tokenize(texts)
            word_stats = (
                get_word_stats(words.distinct).flatten().to_numpy().reshape(-1, 3)
            )
            scores, unigram_counts, token_counts = map(words.sums, word_stats.T)
            return [token_counts, np.diff(words.offsets), unigram_counts, scores]

        return count_batch_tokens

    schema = "n_tokens bigint, n_pre_tokens bigint, n_unigram_tokens bigint, unigram_score double"
    return with_struct_fields(
        docs, make_batch_udf(build_transform, schema)(sanitize_utf8(text_column))
    )
