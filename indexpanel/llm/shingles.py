"""Word shingling: shingle hashes, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from indexpanel.llm.arrays import (
    HASH_MULTIPLIER,
    list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix_hashes,
)
from indexpanel.llm.texts import split_words

SIGNATURE_SIZE = 128
SKETCH_TYPE = "digest binary, size bigint, signature array<smallint>"

_MAX_CELLS_PER_CHUNK = 1 << 22


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased ``width``-word shingles, and their offsets.

    A text with fewer than ``width`` words yields a single shingle of all its words, even if it has none.
    """
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    padded_offsets = sizes_to_offsets(shingle_counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

    shingles = mix_hashes(
        rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    )
    offsets = sizes_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1]] = True
    return shingles[is_first], sizes_to_offsets(
        np.add.reduceat(is_first, offsets[:-1], dtype=np.int32)
    )


def sketch(width: int, seed: int, texts: pa.Array) -> pa.StructArray:
    """Return each shingle set's 128-bit digest, size and MinHash signature, keeping 16 bits per permutation."""
    shingles, offsets = compute_shingle_sets(texts, width)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=SIGNATURE_SIZE, dtype=np.uint32
        )
        | 1
    )
    high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(high_bits * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
    )
    signatures = list_array(
        np.arange(len(offsets)) * SIGNATURE_SIZE, min_hashes.astype(np.int16).ravel()
    )
    return pa.StructArray.from_arrays(
        [digests, np.diff(offsets), signatures], ["digest", "size", "signature"]
    )


def jaccard_matrix(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise Jaccard similarities with a matrix product over the shingles shared by at least two sets.

    Only the off-diagonal entries are meaningful.
    """
    sizes = np.diff(offsets)
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    equals_previous = np.concatenate(
        [[False], sorted_shingles[1:] == sorted_shingles[:-1], [False]]
    )
    is_shared = equals_previous[:-1] | equals_previous[1:]
    rows = offsets_to_parent_indices(offsets)[order[is_shared]]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)))
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(_MAX_CELLS_PER_CHUNK // len(sizes), 1)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)
