"""A small causal self-attention language model over subword IDs, with backpropagation, in NumPy.

One attention head with a learned relative position bias feeds a hidden layer, which predicts the next token's frequency
class. Within a class, a token's probability is proportional to its corpus count. This keeps the output normalised over
the whole vocabulary while being cheap enough to train on and score every token in a corpus.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from pollscope.llm.batches import lengths_to_offsets, segment_sums

# Each window scores its last STRIDE positions. Earlier positions are context, already scored by the previous window.
WINDOW, STRIDE = 32, 24
EMBEDDING_DIM = 16
NUM_CLASSES = 64
# Half of the embedding rows are dedicated to the most frequent tokens; rarer tokens share the rest.
NUM_EMBEDDINGS = 2048

_OVERLAP = WINDOW - STRIDE
_WINDOWS_PER_BATCH, _PRODUCT_BLOCKS = 80, 8
# Processing a batch evicts the token lookup tables from the CPU cache, so look up many batches at once.
_WINDOWS_PER_LOOKUP = 32 * _WINDOWS_PER_BATCH
# np.exp2 is twice as fast as np.exp.
_LOG2_E = 1 / math.log(2)
_MAX_EXPONENT = 30 * _LOG2_E
_CAUSAL_MASK = np.tri(STRIDE, WINDOW, _OVERLAP, np.float32).ravel()
_RELATIVE_POSITIONS = (
    (np.arange(_OVERLAP, WINDOW)[:, None] - np.arange(WINDOW)).clip(0).ravel()
)
_ONES = np.ones(max(WINDOW, EMBEDDING_DIM, NUM_CLASSES), np.float32)
_EMBEDDING_PAIRS = np.arange(NUM_EMBEDDINGS * EMBEDDING_DIM // 2).reshape(
    NUM_EMBEDDINGS, -1
)
_PARAM_SHAPES = {
    "embedding": (NUM_EMBEDDINGS, EMBEDDING_DIM),
    "query": (EMBEDDING_DIM, EMBEDDING_DIM),
    "distance": (WINDOW,),
    "own": (EMBEDDING_DIM, EMBEDDING_DIM),
    "value": (EMBEDDING_DIM, EMBEDDING_DIM),
    "output": (EMBEDDING_DIM, NUM_CLASSES),
}
_PARAM_OFFSETS = lengths_to_offsets(
    [np.prod(shape) for shape in _PARAM_SHAPES.values()]
).tolist()


def _unflatten_params(flat_params: np.ndarray) -> dict[str, np.ndarray]:
    """Split a flat parameter or gradient vector into named, reshaped views."""
    layout = zip(
        _PARAM_SHAPES.items(), _PARAM_OFFSETS, _PARAM_OFFSETS[1:], strict=False
    )
    return {
        name: flat_params[start:end].reshape(shape)
        for (name, shape), start, end in layout
    }


class Windows(NamedTuple):
    """Windows of WINDOW + 1 token ``ids``. The last STRIDE are targets, and ``is_scored`` masks out their padding."""

    ids: np.ndarray
    is_scored: np.ndarray

    def runs(self, order: np.ndarray) -> Iterator["Windows"]:
        """Yield the windows in the given order, in chunks of up to ``_WINDOWS_PER_LOOKUP``."""
        for start in range(0, len(order), _WINDOWS_PER_LOOKUP):
            yield Windows(
                *(
                    array.take(order[start : start + _WINDOWS_PER_LOOKUP], axis=0)
                    for array in self
                )
            )


class _Batch(NamedTuple):
    """Model inputs: ``rows`` holds embedding indices, and ``cells`` the targets' flat indices into ``odds``."""

    rows: np.ndarray
    cells: np.ndarray
    is_scored: np.ndarray


def build_sliding_windows(
    ids: np.ndarray, offsets: np.ndarray, end: int
) -> tuple[Windows, np.ndarray]:
    """Build overlapping windows in which every token, plus one ``end`` token per text, is a target exactly once.

    Also return each text's window offset. Texts are padded with ``end`` on both sides, so no window spans two texts.
    """
    lengths = np.diff(offsets)
    num_windows = lengths // STRIDE + 1
    window_offsets = lengths_to_offsets(num_windows)
    padded_offsets = lengths_to_offsets(num_windows * STRIDE + _OVERLAP + 1)
    padded = np.full(padded_offsets[-1], end, np.intp)
    padded[
        np.arange(len(ids))
        + (padded_offsets[:-1] + _OVERLAP + 1 - offsets[:-1]).repeat(lengths)
    ] = ids
    starts = (
        np.arange(window_offsets[-1]) - window_offsets[:-1].repeat(num_windows)
    ) * STRIDE
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW + 1)[
        padded_offsets[:-1].repeat(num_windows) + starts
    ]
    return (
        Windows(
            windows,
            np.arange(STRIDE) <= (lengths.repeat(num_windows) - starts)[:, None],
        ),
        window_offsets,
    )


class _Activations(NamedTuple):
    """A batch's exponentiated class logits (``odds``) and the intermediate activations needed for backpropagation.

    Neither softmax is normalised. Normalisation is instead applied to the narrower matrices in downstream products.
    """

    odds: np.ndarray
    keys: np.ndarray
    key_columns: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_scale: np.ndarray
    context: np.ndarray
    hidden: np.ndarray


def _reshape_by_window(rows: np.ndarray) -> np.ndarray:
    """Reshape to one matrix per window. Multiplying such small matrices stays in the CPU cache and avoids a copy."""
    return rows.reshape(-1, STRIDE, rows.shape[-1])


def _repeat_columns(values: np.ndarray, width: int) -> np.ndarray:
    """Repeat each value across ``width`` columns. NumPy broadcasting is several times slower on such short rows."""
    return values.repeat(width).reshape(-1, width)


def _clip_in_place(values: np.ndarray, bound: float) -> np.ndarray:
    """Clip to ``[-bound, bound]`` in place. Few arrays need it, and checking first is faster than always clipping."""
    if values.max() > bound or values.min() < -bound:
        values.clip(-bound, bound, out=values)
    return values


@dataclass(frozen=True)
class AttentionModel:
    """Flat model ``parameters``, plus each token ID's embedding row, class and within-class log probability."""

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    parameters: np.ndarray

    @property
    def end(self) -> int:
        """The end-of-sequence (EOS) token ID, which is the highest in the vocabulary."""
        return len(self.rows) - 1

    @classmethod
    def untrained(cls, token_counts: np.ndarray, seed: int) -> "AttentionModel":
        """Initialise a model that approximates the unigram distribution of ``token_counts``."""
        order = np.argsort(-token_counts, kind="stable")
        ranks = np.argsort(order)
        smoothed_counts = token_counts + 0.01
        num_dedicated = NUM_EMBEDDINGS // 2
        # Each class gets an equal share of the remaining mass, so the most frequent tokens get their own classes.
        cum_mass = np.cumsum(smoothed_counts[order])
        classes = np.zeros(len(token_counts), np.intp)
        start = 0
        for class_id in range(NUM_CLASSES):
            classes[order[start:]] = class_id
            used_mass = cum_mass[start - 1] if start else 0.0
            start = min(
                max(
                    np.searchsorted(
                        cum_mass,
                        used_mass
                        + (cum_mass[-1] - used_mass) / (NUM_CLASSES - class_id),
                    ),
                    start + 1,
                ),
                len(cum_mass),
            )
        class_mass = np.bincount(classes, smoothed_counts, NUM_CLASSES)

        flat_params = (
            np.random.default_rng(seed)
            .normal(0, 0.2, _PARAM_OFFSETS[-1])
            .astype(np.float32)
        )
        params = _unflatten_params(flat_params)
        params["distance"][:] = -np.sqrt(np.abs(np.arange(WINDOW) - 1))
        params["output"][0] = np.log(
            np.maximum(class_mass / cum_mass[-1] * NUM_CLASSES, 1e-9)
        )
        embedding_ids = np.where(
            ranks < num_dedicated, ranks, num_dedicated + ranks % num_dedicated
        )
        return cls(
            embedding_ids,
            classes,
            np.log(smoothed_counts / class_mass[classes]),
            flat_params,
        )

    def _forward(
        self, params: dict[str, np.ndarray], embedding_ids: np.ndarray
    ) -> _Activations:
        keys = params["embedding"].take(embedding_ids, axis=0)
        keys_t = keys.transpose(0, 2, 1).copy()
        query_inputs = keys[:, _OVERLAP:].reshape(-1, EMBEDDING_DIM)
        queries = _reshape_by_window(query_inputs @ params["query"])
        attention = (queries * _LOG2_E) @ keys_t
        np.exp2(_clip_in_place(attention, _MAX_EXPONENT), out=attention)
        attention.reshape(len(embedding_ids), -1)[:] *= (
            np.exp(params["distance"]).take(_RELATIVE_POSITIONS) * _CAUSAL_MASK
        )
        scale = _repeat_columns(
            1 / (attention.reshape(-1, WINDOW) @ _ONES[:WINDOW]), EMBEDDING_DIM
        )
        context = (attention @ keys).reshape(-1, EMBEDDING_DIM)
        context *= scale
        hidden = query_inputs @ params["own"]
        hidden += context @ params["value"]
        np.tanh(hidden, out=hidden)
        # The first unit is constant, which makes the first row of the output weights a bias.
        hidden[:, 0] = 1
        exp_logits = (
            _reshape_by_window(hidden) @ (params["output"] * _LOG2_E)
        ).reshape(-1, NUM_CLASSES)
        np.exp2(exp_logits, out=exp_logits)
        return _Activations(
            exp_logits,
            keys,
            keys_t,
            query_inputs,
            queries,
            attention,
            scale,
            context,
            hidden,
        )

    def _batches(self, windows: Windows) -> Iterator[_Batch]:
        embedding_ids = self.rows.take(windows.ids[:, :-1])
        classes = self.classes.take(windows.ids[:, -STRIDE:])
        for start in range(0, len(embedding_ids), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            target_indices = classes[batch_slice].ravel() + np.arange(
                0, classes[batch_slice].size * NUM_CLASSES, NUM_CLASSES
            )
            yield _Batch(
                embedding_ids[batch_slice],
                target_indices,
                windows.is_scored[batch_slice].ravel(),
            )

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return each target's natural log probability given the preceding tokens; zero for padding."""
        params = _unflatten_params(self.parameters)

        def predict_class_probs(batch: _Batch) -> np.ndarray:
            exp_logits = self._forward(params, batch.rows).odds
            return exp_logits.take(batch.cells) / (exp_logits @ _ONES[:NUM_CLASSES])

        class_log_probs = np.log(
            np.concatenate(
                [predict_class_probs(batch) for batch in self._batches(windows)]
            )
        ).reshape(-1, STRIDE)
        return (
            class_log_probs + self.log_shares.take(windows.ids[:, -STRIDE:])
        ) * windows.is_scored

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its EOS token."""
        windows, window_offsets = build_sliding_windows(ids, offsets, self.end)
        log_probs = [
            self.log_probabilities(chunk).sum(axis=1)
            for chunk in windows.runs(np.arange(window_offsets[-1]))
        ]
        return segment_sums(np.concatenate(log_probs), window_offsets) / np.log(10)

    def gradient(self, windows: Windows) -> np.ndarray:
        """Return the gradient of the negative log-likelihood summed over all targets."""
        return sum(map(self._gradient, self._batches(windows)))

    def _gradient(self, batch: _Batch) -> np.ndarray:
        params = _unflatten_params(self.parameters)
        flat_grads = np.zeros(len(self.parameters), self.parameters.dtype)
        grads = _unflatten_params(flat_grads)
        (
            exp_logits,
            keys,
            keys_t,
            query_inputs,
            queries,
            attention,
            scale,
            context,
            hidden,
        ) = self._forward(params, batch.rows)

        exp_sums = exp_logits @ _ONES[:NUM_CLASSES]
        exp_logits.ravel()[batch.cells] -= exp_sums
        weight = _repeat_columns(batch.is_scored / exp_sums, EMBEDDING_DIM)
        weighted = hidden * weight
        num_blocks = math.gcd(len(keys), _PRODUCT_BLOCKS)
        block_grads = weighted.reshape(num_blocks, -1, EMBEDDING_DIM).transpose(
            0, 2, 1
        ) @ exp_logits.reshape(num_blocks, -1, NUM_CLASSES)
        block_grads.sum(axis=0, out=grads["output"])
        d_hidden = (_reshape_by_window(exp_logits) @ params["output"].T.copy()).reshape(
            -1, EMBEDDING_DIM
        )
        weight -= np.multiply(weighted, hidden, out=weighted)
        d_hidden *= weight
        grads["own"][:], grads["value"][:] = (
            query_inputs.T @ d_hidden,
            context.T @ d_hidden,
        )

        d_context = d_hidden @ params["value"].T.copy()
        d_context *= scale
        d_scores = _reshape_by_window(d_context) @ keys_t
        d_scores -= (
            np.multiply(context, d_context, out=context) @ _ONES[:EMBEDDING_DIM]
        ).reshape(-1, STRIDE, 1)
        d_scores *= attention
        grads["distance"][:] = np.bincount(
            _RELATIVE_POSITIONS, d_scores.sum(axis=0).ravel()
        )
        d_queries = (d_scores @ keys).reshape(-1, EMBEDDING_DIM)
        grads["query"][:] = query_inputs.T @ d_queries

        d_query_inputs = d_hidden @ params["own"].T.copy()
        d_query_inputs += d_queries @ params["query"].T.copy()
        d_keys = attention.transpose(0, 2, 1) @ _reshape_by_window(d_context)
        d_keys += d_scores.transpose(0, 2, 1) @ queries
        d_keys[:, _OVERLAP:] += _reshape_by_window(d_query_inputs)
        # View the values as complex numbers to scatter-add them to the embedding rows two at a time.
        complex_dtype = np.result_type(flat_grads, np.complex64)
        pair_indices = _EMBEDDING_PAIRS.take(batch.rows, axis=0)
        np.add.at(
            grads["embedding"].ravel().view(complex_dtype),
            pair_indices.ravel(),
            d_keys.ravel().view(complex_dtype),
        )
        return flat_grads

    def train(
        self,
        token_slices: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float,
        seed: int,
    ) -> int:
        """Train in place with Adam on all windows of the ``(ids, offsets)`` slices, and return the token count."""
        first_moment = np.zeros_like(self.parameters)
        second_moment = np.zeros_like(self.parameters)
        params_to_clip = [
            _unflatten_params(self.parameters)[name] for name in ("distance", "output")
        ]
        rng = np.random.default_rng(seed)
        num_steps = 0
        num_tokens = 0
        for ids, offsets in token_slices:
            windows, window_offsets = build_sliding_windows(ids, offsets, self.end)
            num_tokens += int(windows.is_scored.sum())
            for batch in chain.from_iterable(
                map(self._batches, windows.runs(rng.permutation(window_offsets[-1])))
            ):
                # The epsilon keeps the moments of unused rows from decaying into slow subnormal floats.
                update = self._gradient(batch)
                num_steps = num_steps + 1
                update += 1e-12
                first_moment *= 0.9
                first_moment += update
                second_moment *= 0.99
                second_moment += np.square(update, out=update)
                np.sqrt(second_moment, out=update)
                update += 0.01
                np.divide(first_moment, update, out=update)
                update *= (
                    learning_rate * (1 - 0.99**num_steps) ** 0.5 / (1 - 0.9**num_steps)
                )
                self.parameters[:] -= update
                for param in params_to_clip:
                    # Hidden activations are in [-1, 1], so this keeps every exponential finite in float32.
                    param.clip(-80 / EMBEDDING_DIM, 80 / EMBEDDING_DIM, out=param)
        return num_tokens
