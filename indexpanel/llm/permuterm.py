"""Find words at edit distance 1 using a permuterm index, a sorted list of all word rotations.

One rotation of ``colour`` with its terminator is ``r$colou``. Dropping the last letter gives the key ``r$colo``, stored
in the ``stem`` column. Rotations that start with a key and have at most one extra letter are one edit apart: ``r$colo``
itself is ``color`` (a deletion), and ``r$coloi`` is ``coloir`` (a substitution). Every edit position comes last in some
rotation, so these key ranges cover all neighbours, and each range is bounded by the alphabet size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexpanel.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    rebatch_by_group,
)
from indexpanel.llm.texts import code_points
from indexpanel.runtime import limit_arrow_batch_size

TERMINATOR = " "

# How a key is derived from a rotation: unchanged, by deleting a letter, or by deleting a repeat of the previous letter.
_WHOLE, _SKIPPED, _SKIPPED_AGAIN = range(3)

# To bound key length, letters far from the edit are replaced by a digest that is as long as one block.
_PREFIX_BLOCK_SIZE = 32
_ROTATION_BATCH_SIZE = 100_000


def find_near_words(vocabulary: DataFrame) -> DataFrame:
    """Return ``(rank, n_near, best)`` for distinct ``(word, rank)`` rows: the neighbour count and lowest neighbour rank.

    Neighbours differ by one inserted, deleted or substituted code point. Words with no neighbours are omitted.
    """
    limit_arrow_batch_size(vocabulary.sparkSession)
    rotations_df = vocabulary.select("word", "rank").mapInArrow(
        _generate_rotations, "stem string, rank bigint, kind tinyint"
    )
    sorted_df = rotations_df.repartitionByRange("stem").sortWithinPartitions(
        "stem", "rank"
    )
    neighbours_df = sorted_df.mapInArrow(
        _scan_ranges, "rank bigint, n_near bigint, best bigint"
    )
    return neighbours_df.groupBy("rank").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )


def _generate_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters, offsets = code_points(batch["word"])
        lengths = np.diff(offsets) - 2
        ranks = np.repeat(batch["rank"].to_numpy(), 2 * lengths + 1)
        kinds = np.full(len(ranks), _WHOLE, np.int8)
        positions = concat_ranges(offsets[:-1] + 1, lengths)
        deletion_indices = concat_ranges(
            sizes_to_offsets(2 * lengths + 1)[:-1], lengths
        )
        kinds[deletion_indices] = np.where(
            letters[positions] == letters[positions - 1], _SKIPPED_AGAIN, _SKIPPED
        )
        keys = chain.from_iterable(map(_iter_rotation_keys, batch["word"].to_pylist()))
        for start in range(0, len(ranks), _ROTATION_BATCH_SIZE):
            chunk = slice(start, start + _ROTATION_BATCH_SIZE)
            chunk_keys = list(islice(keys, _ROTATION_BATCH_SIZE))
            yield pa.record_batch(
                {
                    "stem": pa.array(chunk_keys, pa.string()),
                    "rank": ranks[chunk],
                    "kind": kinds[chunk],
                }
            )


def _iter_rotation_keys(word: str) -> Iterator[str]:
    """Iterate over the rotations with each letter deleted in turn, followed by all full rotations."""
    prefixes = [TERMINATOR + prefix for prefix in _encode_prefixes(word)]
    suffixes = [suffix[::-1] for suffix in reversed(_encode_prefixes(word[::-1]))]
    return chain(map(add, suffixes[1:], prefixes), map(add, suffixes, prefixes))


def _encode_prefixes(word: str) -> list[str]:
    """Return all prefixes, starting with the empty one, with their complete blocks replaced by one 128-bit digest."""
    prefixes, digest, hasher = [], "", xxhash.xxh3_128()
    for start in range(0, len(word) + 1, _PREFIX_BLOCK_SIZE):
        if start:
            hasher.update(word[start - _PREFIX_BLOCK_SIZE : start].encode())
            digest = hasher.hexdigest()
        prefixes += [
            digest + word[start:end]
            for end in range(start, min(start + _PREFIX_BLOCK_SIZE, len(word) + 1))
        ]
    return prefixes


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each word's neighbour count and lowest neighbour rank within each key range.

    Deleting either letter of a doubled pair is the same edit, so it is counted once.
    """
    for batch, offsets in rebatch_by_group(batches, ["stem"]):
        group_sizes = np.diff(offsets)
        matched_indices = concat_ranges(
            offsets[:-1][group_sizes > 1], group_sizes[group_sizes > 1]
        )
        ranks, kinds = (
            batch[name].to_numpy()[matched_indices] for name in ("rank", "kind")
        )
        offsets = sizes_to_offsets(group_sizes[group_sizes > 1])
        group_ids = offsets_to_parent_indices(offsets)
        n_full, n_deletions, n_repeat_deletions = (
            np.bincount(group_ids[kinds == kind], minlength=len(offsets))[group_ids]
            for kind in (_WHOLE, _SKIPPED, _SKIPPED_AGAIN)
        )
        n_near = np.where(
            kinds == _WHOLE,
            n_deletions,
            n_deletions + n_repeat_deletions - 1 + n_full * (kinds == _SKIPPED),
        )
        group_starts = offsets[group_ids]
        best_ranks = ranks[group_starts + (np.arange(len(ranks)) == group_starts)]
        yield pa.record_batch({"rank": ranks, "n_near": n_near, "best": best_ranks})
