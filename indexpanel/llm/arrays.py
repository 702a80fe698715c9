"""NumPy and Arrow helpers for ragged arrays, stored as a flat values array plus offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing constant: 2**64 divided by the golden ratio. It is odd and has well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as consecutive ids from 0, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche mixer to 64-bit hashes. It is bijective, so it adds no collisions."""
    product = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER
    return product ^ (product >> np.uint64(29))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` elements starting at each position. Trailing windows are zero-padded."""
    window_hashes = hashes.copy()
    for shift in range(1, width):
        window_hashes *= HASH_MULTIPLIER
        window_hashes[:-shift] += hashes[shift:]
    return mix_hashes(window_hashes)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``. Never yields an empty batch."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches that never split a group, with their group offsets. Input must be sorted by non-null ``keys``."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = np.any(
            [np.asarray(pc.not_equal(rows[key][1:], rows[key][:-1])) for key in keys],
            axis=0,
        )
        offsets = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if len(offsets) > 1:
            yield rows.slice(0, offsets[-1]), offsets
        remainder = rows.slice(offsets[-1])
    if remainder is not None and len(remainder):
        yield remainder, np.array([0, len(remainder)])
