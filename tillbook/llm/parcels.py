"""Helpers for shuffling packed arrays instead of individual rows.

N-grams and band keys outnumber documents a thousand to one, and Spark's per-row overhead would exceed the work done on
each. Instead, a task sorts its 64-bit hashes, splits them at the shards' hash range boundaries, and emits one packed
row per shard. There is no per-row Python work, so very small arrays cost no more than plain rows would.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers and shifts of the SplitMix64 finaliser, a bijection on 64-bit integers.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit values to uniformly distributed hashes, without collisions."""
    for shift, multiplier in _MIX_STEPS:
        values = values ^ (values >> np.uint64(shift))
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def find_run_boundaries(values: np.ndarray, also: np.ndarray | int = 0) -> np.ndarray:
    """Return the start of each run of equal values and the end of the last. ``also`` gives extra split indices."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    is_boundary[also] = True
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)``."""
    lengths = ends - starts
    return np.repeat(ends - lengths.cumsum(), lengths) + np.arange(lengths.sum())


def sort_and_deduplicate_segments(
    values: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each segment of ``values`` in place, then return the deduplicated segments and their new boundaries."""
    for start, end in pairwise(boundaries.tolist()):
        values[start:end].sort()
    run_boundaries = find_run_boundaries(values, also=boundaries)
    return values[run_boundaries[:-1]], np.searchsorted(run_boundaries, boundaries)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort uniformly distributed values. Sorting with the indices in the low bits is several times faster."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    order = np.bitwise_and(sort_keys, index_mask, out=sort_keys).view(np.int64)
    nearly_sorted = hashes[order]
    return (
        order
        if (nearly_sorted[1:] >= nearly_sorted[:-1]).all()
        else order[np.argsort(nearly_sorted, kind="stable")]
    )


def partition_by_shard(
    sorted_hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted hashes, returning the non-empty shards' ids in ascending order and their boundaries."""
    shard_ids = (
        (sorted_hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    ).view(np.int64)
    boundaries = find_run_boundaries(shard_ids)
    return shard_ids[boundaries[:-1]], boundaries


def pack_array(values: np.ndarray, boundaries: np.ndarray | None = None) -> pa.Array:
    """Pack the raw bytes of ``values`` into a binary column: one row per segment, or one row without ``boundaries``."""
    offsets = (
        np.asarray([0, len(values)] if boundaries is None else boundaries)
        * values.itemsize
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def unpack_array(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack all rows of a binary column into one flat array."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.large_binary())
    _, offsets, data = combined.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [combined.offset, combined.offset + len(combined)]
    ]
    return np.frombuffer(data[start:end], dtype) if end > start else np.empty(0, dtype)


def encode_varints(
    values: np.ndarray, boundaries: np.ndarray | None = None
) -> pa.Array:
    """Like :func:`pack_array`, for mostly small non-negative integers: big-endian varints with seven bits per byte."""
    multibyte_indices = np.flatnonzero(values > 127)
    shifts = np.arange(0, max(int(values.max(initial=0)).bit_length(), 1), 7)[::-1]
    high_bits = values[multibyte_indices, None] >> shifts[:-1]
    insert_indices = np.broadcast_to(multibyte_indices[:, None], high_bits.shape)[
        high_bits > 0
    ]
    data = np.insert(
        values.astype(np.uint8) & 127,
        insert_indices,
        high_bits[high_bits > 0].astype(np.uint8) | 128,
    )
    return pack_array(
        data,
        (
            None
            if boundaries is None
            else boundaries + np.searchsorted(insert_indices, boundaries)
        ),
    )


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data = unpack_array(column, np.uint8)
    values = data[data < 128].astype(np.int64)
    continuation_indices = np.flatnonzero(data > 127)
    value_indices = continuation_indices - np.arange(len(continuation_indices))
    boundaries = find_run_boundaries(value_indices)
    shifts = 7 * (
        np.repeat(boundaries[1:], np.diff(boundaries))
        - np.arange(len(continuation_indices))
    )
    np.add.at(
        values,
        value_indices,
        (data[continuation_indices] & 127).astype(np.int64) << shifts,
    )
    return values
