"""Compact encoding of 64-bit id sets (about two bytes per id), for jobs that shuffle many copies of them.

Sorted ids are delta-encoded as little-endian varints with seven payload bits per byte. The high bit marks the last
byte of each delta.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

_VARINT_PAYLOAD_BITS = 7
_VARINT_STOP_BIT = 1 << _VARINT_PAYLOAD_BITS
_VARINT_WIDTH_LIMITS = np.array(
    [1 << bits for bits in range(_VARINT_PAYLOAD_BITS, 64, _VARINT_PAYLOAD_BITS)],
    np.uint64,
)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    return np.insert(np.cumsum(values), 0, 0)


def pack_id_sets(id_lists: pa.Array) -> pa.Array:
    """Encode each sorted list of ids as bytes. Lists must be non-empty and contain no nulls."""
    ids = id_lists.flatten().to_numpy().astype(np.uint64)
    offsets = _prefix_sums(id_lists.value_lengths().to_numpy())
    deltas = np.diff(ids, prepend=np.uint64(0))
    deltas[offsets[:-1]] = ids[offsets[:-1]]
    widths = np.searchsorted(_VARINT_WIDTH_LIMITS, deltas, side="right") + 1
    byte_offsets = _prefix_sums(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    for byte_index in range(widths.max(initial=0)):
        active_indices = np.flatnonzero(widths > byte_index)
        data[byte_offsets[active_indices] + byte_index] = (
            deltas[active_indices] >> _VARINT_PAYLOAD_BITS * byte_index
        ) % _VARINT_STOP_BIT
    data[byte_offsets[1:] - 1] |= _VARINT_STOP_BIT
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)


def unpack_id_sets(packed_sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed sets into a flat id array and offsets: the start of each set, then the end of the last."""
    packed = packed_sets.to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(packed), np.uint8)
    stop_indices = np.flatnonzero(data >= _VARINT_STOP_BIT)
    deltas = (data[stop_indices] - _VARINT_STOP_BIT).astype(np.uint64)
    widths = np.diff(stop_indices, prepend=-1)
    for bytes_from_end in range(1, widths.max(initial=0)):
        active_indices = np.flatnonzero(widths > bytes_from_end)
        deltas[active_indices] = (
            deltas[active_indices] << _VARINT_PAYLOAD_BITS
            | data[stop_indices[active_indices] - bytes_from_end]
        )
    # The prefix sums may overflow and wrap around, but their differences remain exact.
    sums = _prefix_sums(deltas)
    offsets = np.searchsorted(
        stop_indices, _prefix_sums(np.fromiter(map(len, packed), np.int64))
    )
    return (sums[1:] - sums[offsets[:-1]].repeat(np.diff(offsets))).view(
        np.int64
    ), offsets


def find_most_frequent_ids(
    groups: pa.Array, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the most frequent ids in each group of packed sets, up to that group's entry in ``limits``.

    Return parallel arrays of group index, id and number of sets containing the id. Ties are broken by ascending id.
    """
    ids, offsets = unpack_id_sets(groups.flatten())
    group_sizes = np.diff(offsets[_prefix_sums(groups.value_lengths().to_numpy())])
    codes, unique_ids = pd.factorize(ids, sort=True)
    pair_keys, counts = np.unique(
        (np.arange(len(groups)) * len(unique_ids)).repeat(group_sizes) + codes,
        return_counts=True,
    )
    group_indices = pair_keys // len(unique_ids)
    order = np.argsort(group_indices * (counts.max() + 1) - counts, kind="stable")
    cutoffs = np.searchsorted(group_indices, np.arange(len(groups))) + limits
    top_indices = order[np.arange(len(pair_keys)) < cutoffs[group_indices]]
    return (
        group_indices[top_indices],
        unique_ids[pair_keys[top_indices] % len(unique_ids)],
        counts[top_indices],
    )
