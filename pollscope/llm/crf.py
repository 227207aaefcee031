"""A linear-chain conditional random field (CRF) for word-level language identification."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pollscope.llm.batches import Words, lengths_to_offsets

LEXICON_WORDS = 2_000
_LEXICON_MIN_TEXTS = 3
_HASH_BITS = 17
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_WORDS = 128
_STEPS = 200
_SEQUENCES_PER_STEP = 48
_SEQUENCE_WORDS = 32
_SWITCH_RATE = 0.04
_LEARNING_RATE, _TRANSITION_RATE = 0.1, 0.5


def extract_letters(words: pa.Array) -> pa.Array:
    """Lowercase each word and keep only its letters and combining marks. Words without letters become empty."""
    return pc.utf8_lower(pc.replace_substring_regex(words, r"^\PL+|[^\pL\pM]+", ""))


def _forward_messages(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the forward message for each word in a batch of concatenated sequences.

    The input is split into chunks that are processed together in vectorized passes, until each chunk's incoming
    message matches the previous chunk's outgoing message. This equals the exact recursion and typically converges
    in about two passes, because the influence of earlier words decays quickly.
    """
    num_words, num_labels = emissions.shape
    padding = -num_words % _CHUNK_WORDS
    emissions = np.concatenate([emissions, np.ones((padding, num_labels))]).reshape(
        -1, _CHUNK_WORDS, num_labels
    )
    emissions = np.ascontiguousarray(emissions.transpose(1, 2, 0))
    is_start = np.append(is_start, np.ones(padding, bool)).reshape(-1, _CHUNK_WORDS).T
    messages = np.empty_like(emissions)
    incoming = np.ones(emissions.shape[1:])
    for _ in range(emissions.shape[2]):
        message = incoming
        for step in range(_CHUNK_WORDS):
            messages[step] = np.where(is_start[step], 1.0, message)
            belief = messages[step] * emissions[step]
            message = transitions.T @ (belief / belief.sum(axis=0))
        if np.allclose(message[:, :-1], incoming[:, 1:], rtol=1e-12, atol=0):
            break
        incoming[:, 1:] = message[:, :-1]
    return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:num_words]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones(matrix.shape[1]))[:, None]


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and expected transition counts for the sequences delimited by ``offsets``.

    ``emissions`` (per word and label) and ``transitions`` are positive potentials, not log scores.
    """
    is_boundary = np.zeros(len(emissions) + 1, bool)
    is_boundary[offsets] = True
    forward = _forward_messages(emissions, is_boundary[:-1], transitions)
    backward = (
        emissions
        * _forward_messages(emissions[::-1], is_boundary[:0:-1], transitions.T)[::-1]
    )
    backward /= np.einsum("wl,wl->w", forward, backward)[:, None]
    pair_weights = (
        _normalise_rows(forward * emissions)[:-1].T
        @ (backward * ~is_boundary[:-1, None])[1:]
    )
    return forward * backward, transitions * pair_weights


@dataclass(frozen=True)
class WordTagger:
    """A fitted CRF: per-language lexicons and feature weights, plus transition scores between languages."""

    languages: list[str]
    lexicons: list[pa.Array]
    feature_weights: np.ndarray
    transition_scores: np.ndarray

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word and feature indices for hashed n-grams, affixes and lexicon membership."""
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        char_to_word = np.arange(len(words)).repeat(lengths)
        word_ids = []
        hashes = []
        ngrams = np.zeros_like(code_points)
        for size in range(1, _LONGEST_AFFIX + 1):
            last_chars = code_points[size - 1 :]
            ngrams = (ngrams[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
            eligible = np.flatnonzero(lengths >= size)
            word_ids += [eligible, eligible]
            hashes += [
                ngrams[offsets[eligible]] + np.uint64(1),
                ngrams[offsets[eligible + 1] - size] + np.uint64(2),
            ]
            if size <= _LONGEST_GRAM:
                within_word = np.flatnonzero(
                    char_to_word[: len(last_chars)] == char_to_word[size - 1 :]
                )
                word_ids.append(char_to_word[within_word])
                hashes.append(ngrams[within_word])
        feature_ids = [
            (
                np.concatenate(hashes) * _HASH_MULTIPLIER >> np.uint64(64 - _HASH_BITS)
            ).view(np.int64)
        ]
        for lang_index, lexicon in enumerate(self.lexicons):
            word_ids.append(
                np.flatnonzero(pc.is_in(words, lexicon).to_numpy(zero_copy_only=False))
            )
            feature_ids.append(np.full(len(word_ids[-1]), 2**_HASH_BITS + lang_index))
        return np.concatenate(word_ids), np.concatenate(feature_ids)

    def _weigh(
        self, num_words: int, word_ids: np.ndarray, feature_ids: np.ndarray
    ) -> np.ndarray:
        scores = np.stack(
            [
                np.bincount(word_ids, weights[feature_ids], num_words)
                for weights in self.feature_weights
            ]
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), -50.0)).T

    def weights(self, words: pa.Array) -> np.ndarray:
        """Return emission potentials per word and language. Expects words normalized by ``extract_letters``."""
        return self._weigh(len(words), *self._features(words))

    def probabilities(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each word's marginal language probabilities, given the ``emissions`` of all words in its text."""
        return forward_backward(emissions, offsets, np.exp(self.transition_scores))[0]

    @classmethod
    def fit(cls, texts: Mapping[str, Sequence[str]], seed: int = 0) -> "WordTagger":
        """Fit by maximizing the conditional likelihood of code-switched sequences synthesized from labelled texts."""
        languages = sorted(texts)
        words_by_lang, lexicons = zip(
            *(_extract_words_and_lexicon(texts[lang]) for lang in languages),
            strict=True,
        )
        num_langs = len(languages)
        initial_weights = np.zeros((num_langs, 2**_HASH_BITS + num_langs), np.float32)
        tagger = cls(
            languages, list(lexicons), initial_weights, np.zeros((num_langs, num_langs))
        )
        all_words = pa.concat_arrays(words_by_lang)
        lang_offsets = lengths_to_offsets(list(map(len, words_by_lang)))
        feature_grad_sq = np.full_like(tagger.feature_weights, 1.0)
        transition_grad_sq = np.ones((num_langs, num_langs))
        offsets = np.arange(_SEQUENCES_PER_STEP + 1) * _SEQUENCE_WORDS
        rng = np.random.default_rng(seed)

        for _ in range(_STEPS * max(1, num_langs // 4)):
            sample_indices, labels = _sample_code_switched_sequences(
                lang_offsets, offsets, rng
            )
            word_ids, feature_ids = tagger._features(all_words.take(sample_indices))
            emissions = tagger._weigh(len(sample_indices), word_ids, feature_ids)
            expected, expected_transitions = forward_backward(
                emissions, offsets, np.exp(tagger.transition_scores)
            )
            observed = np.eye(num_langs)[labels]
            sequences = observed.reshape(-1, _SEQUENCE_WORDS, num_langs)

            # Adagrad update; the gradient is observed minus expected counts.
            active_ids, inverse = np.unique(feature_ids, return_inverse=True)
            gradient = np.stack(
                [
                    np.bincount(inverse, residual[word_ids])
                    for residual in (observed - expected).T
                ]
            )
            feature_grad_sq[:, active_ids] += gradient**2
            tagger.feature_weights[:, active_ids] += (
                _LEARNING_RATE * gradient / np.sqrt(feature_grad_sq[:, active_ids])
            )
            gradient = (
                np.einsum("swa,swb->ab", sequences[:, :-1], sequences[:, 1:])
                - expected_transitions
            )
            transition_grad_sq += gradient**2
            tagger.transition_scores[:] += (
                _TRANSITION_RATE * gradient / np.sqrt(transition_grad_sq)
            )
        return tagger


def _extract_words_and_lexicon(texts: Sequence[str]) -> tuple[pa.Array, pa.Array]:
    """Return one language's words in text order, and a lexicon of those with the highest document frequency."""
    words = Words.split(pa.array(texts, pa.string()))
    letters = extract_letters(words.distinct)
    words = words.only(pc.binary_length(letters).to_numpy() > 0)
    tokens = letters.take(words.index)
    spans = zip(words.offsets, words.offsets[1:], strict=False)
    doc_freq = Counter(
        word for start, end in spans for word in tokens[start:end].unique().to_pylist()
    )
    lexicon = [
        word
        for word, count in doc_freq.most_common(LEXICON_WORDS)
        if count >= _LEXICON_MIN_TEXTS
    ]
    return tokens, pa.array(lexicon, pa.string())


def _sample_code_switched_sequences(
    lang_offsets: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample sequences with random language switches. Return indices into the combined word array, and labels."""
    is_run_start = rng.random(offsets[-1]) < _SWITCH_RATE
    is_run_start[offsets[:-1]] = True
    run_ids = is_run_start.cumsum() - 1
    labels = rng.integers(len(lang_offsets) - 1, size=run_ids[-1] + 1)[run_ids]
    starts = rng.integers(lang_offsets[-1], size=run_ids[-1] + 1)[run_ids]
    return (
        lang_offsets[labels]
        + (starts + np.arange(len(run_ids))) % np.diff(lang_offsets)[labels],
        labels,
    )
