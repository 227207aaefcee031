"""Run NumPy and Arrow code over a text column in size-bounded slices, without splitting individual texts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20
CACHE_BYTES = 16 * 2**20

BatchTransform = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis. Empty segments sum to zero."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a ListArray with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_strings(values: pa.Array) -> list[str]:
    """Convert Arrow strings to Python strings, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_slices(
    batches: Iterable[pa.Array], size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` bytes or items from string, binary or list batches. Values are never split."""
    for batch in batches:
        lengths = (
            pc.list_value_length(batch)
            if pa.types.is_list(batch.type)
            else pc.binary_length(batch)
        )
        slice_ids = lengths_to_offsets(lengths.fill_null(0))[:-1] // size
        for start, count in zip(
            *np.unique(slice_ids, return_index=True, return_counts=True)[1:],
            strict=True
        ):
            yield batch.slice(start, count)


def make_batch_udf(
    make_transform: Callable[[], BatchTransform], fields: str, size: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF returning a struct of ``fields``. The transform is built once per task and run per slice."""
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for values in iter_slices(batches, size):
            transform = transform or make_transform()
            results = [
                pa.array(result, field.type)
                for result, field in zip(transform(values), arrow_fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(results, fields=arrow_fields)

    # The UDF is deterministic. Marking it nondeterministic only stops Spark from re-evaluating it in filters.
    return arrow_udf(apply, schema).asNondeterministic()


def sanitize_utf8(text_column: str) -> Column:
    """Prepare text for Arrow by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_column).cast("string"), lit("")))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text ``n`` is ``distinct[index[offsets[n]:offsets[n + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, with ``offsets`` marking the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = cls.of(
            word_lists.flatten(), lengths_to_offsets(word_lists.value_lengths())
        )
        return words.only(pc.binary_length(words.distinct).to_numpy() > 0)

    def only(self, vocab_mask: np.ndarray) -> "Words":
        """Filter word occurrences using a boolean mask over the distinct words."""
        if vocab_mask.all():
            return self
        occurrence_mask = vocab_mask[self.index]
        return Words(
            self.distinct,
            self.index[occurrence_mask],
            lengths_to_offsets(occurrence_mask)[self.offsets],
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per distinct word."""
        return segment_sums(values[self.index], self.offsets)

    def concatenated(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate ``lists`` over the words of each text, given one list per distinct word."""
        occurrence_lists = lists.take(self.index)
        return to_list_array(
            occurrence_lists.values, occurrence_lists.offsets.to_numpy()[self.offsets]
        )


def find_word_indices(vocab: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in a large ``vocab``, or -1 if it is missing. ``words`` must be distinct."""
    # Reverse the lookup so the hash table is built on the smaller array, words.
    match_indices = pc.index_in(vocab, words).fill_null(-1).to_numpy()
    vocab_indices = np.full(len(words), -1)
    vocab_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
        match_indices >= 0
    )
    return vocab_indices


class WordCache:
    """Cache the result of ``compute`` for each distinct word, so a task rarely recomputes it."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._results.nbytes > CACHE_BYTES:
            # Frequent words tend to appear early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        indices = find_word_indices(self._words, words)
        cache_misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._results = pa.concat_arrays([self._results, self._compute(cache_misses)])
        return self._results.take(indices)
