"""Split texts into overlapping segments so that identical word windows fall in segments with the same *anchor*.

A window's anchor is an n-gram covering just over half of its words, selected from the window's contents alone using
the mod-minimizer of Groot Koerkamp and Pibiri (2024). Adjacent windows usually select the same anchor, in which case
they are merged into one segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from indexpanel.llm.arrays import concat_ranges, rolling_hashes

# Repetitive text has the same anchor throughout, so cap the number of windows in a segment.
_MAX_WINDOWS_PER_SEGMENT = 32

# Anchor collisions only cost a little extra work, so a short hash is enough.
ANCHOR_BITS = 48

_POSITION_MASK = (1 << 32) - 1


class AnchoredSegments(NamedTuple):
    """Segments stored as parallel arrays of anchor hash, start index in the batch's flattened words, and length."""

    anchors: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> AnchoredSegments:
        return AnchoredSegments(*(values[indices] for values in self))


def split_into_segments(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchoredSegments:
    """Assign every window of every text to exactly one segment, given the word hashes and text offsets."""
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    num_candidates = max((window_size - 1) // 2, 1)
    min_bigram_pos = _sliding_argmin(rolling_hashes(hashes, 2), window_size - 1).take(
        starts
    )
    anchors = rolling_hashes(hashes, window_size - num_candidates + 1).take(
        starts + (min_bigram_pos - starts) % num_candidates
    )
    anchors = (anchors >> 64 - ANCHOR_BITS).view(np.int64)

    is_run_start = np.diff(starts, prepend=-window_size) > 1
    is_run_start[1:] |= anchors[1:] != anchors[:-1]
    run_starts = np.flatnonzero(is_run_start)
    segment_counts = -(
        -np.diff(run_starts, append=len(starts)) // _MAX_WINDOWS_PER_SEGMENT
    )
    first_windows = (
        np.repeat(run_starts, segment_counts)
        + concat_ranges(np.zeros_like(run_starts), segment_counts)
        * _MAX_WINDOWS_PER_SEGMENT
    )
    return AnchoredSegments(
        anchors[first_windows],
        starts[first_windows],
        np.diff(first_windows, append=len(starts)) + window_size - 1,
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of size ``width``. Ties go to the leftmost."""
    packed_min = hashes.view(np.int64) & ~_POSITION_MASK | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed_min[:-step] = np.minimum(packed_min[:-step], packed_min[step:])
        covered += step
    return packed_min & _POSITION_MASK
