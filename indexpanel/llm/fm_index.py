"""A compressed full-text index over symbol sequences, used to compute matching statistics for query sequences.

The FM-index (Ferragina and Manzini, 2000) stores neither the text nor its suffix array, only the Burrows-Wheeler
transform in a wavelet tree. The sorted suffixes that start with a pattern form a range of *rows*, and prepending a
symbol to the pattern (one backward search step) takes a single traversal of the tree. On a mismatch, the pattern is
truncated from the right using the longest common prefix (LCP) array, as in Ohlebusch, Gog and Kügel (2010).
"""

from __future__ import annotations

import numpy as np

from indexpanel.llm.arrays import sizes_to_offsets

MAX_STAMP = np.iinfo(np.int64).max


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, with the nodes of each level concatenated.

    Each 32-bit block shares a machine word with the count of preceding ones, so a rank query takes a single lookup.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            words = np.packbits(
                np.pad(is_set, (0, 32 - len(is_set) % 32)), bitorder="little"
            ).view("<u4")
            cumulative_ones = sizes_to_offsets(np.bitwise_count(words))
            self.levels.append(
                (cumulative_ones[:-1] << 32 | words, len(is_set) - cumulative_ones[-1])
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: for each symbol, the count of smaller elements plus equal ones before its position."""
        for bit, (blocks, num_zeros) in enumerate(self.levels):
            block = blocks.take(positions >> 5)
            ones_before = (block >> 32) + np.bitwise_count(
                block & (1 << (positions & 31)) - 1
            )
            positions = positions - ones_before
            positions += (num_zeros + ones_before - positions) & -(symbols >> bit & 1)
        return positions


class FMIndex:
    """An index over sequences of small non-negative integers, each with a *stamp* (logical timestamp) that orders it."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, stamps: np.ndarray):
        text = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
        suffix_array, self.common = _build_suffix_and_lcp_arrays(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.enclosing = np.stack(
            [
                _nearest_smaller_indices(self.common, -1),
                _nearest_smaller_indices(self.common, 1),
            ]
        )

        self.stamps, stamp_ranks = np.unique(stamps, return_inverse=True)
        stamp_ranks = np.repeat(
            stamp_ranks.astype(np.min_scalar_type(len(self.stamps))),
            np.diff(offsets) + 1,
        )
        self.ages = _RangeMinTree(stamp_ranks[suffix_array])
        # The extra last symbol represents all out-of-vocabulary symbols.
        symbol_offsets = sizes_to_offsets(np.append(np.bincount(text), 0))
        self.symbol_rows = np.stack([symbol_offsets[:-1], symbol_offsets[1:]])
        self.symbol_ages = self.ages.least(*self.symbol_rows)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, stamps: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position, among sequences with an earlier stamp.

        All query sequences are scanned in lockstep, from right to left.
        """
        symbols = np.minimum(symbols.astype(np.int64) + 1, len(self.symbol_ages) - 1)
        match_lengths = np.zeros(len(symbols), np.int64)
        pos, start, stamp_rank = (
            offsets[1:] - 1,
            offsets[:-1],
            np.searchsorted(self.stamps, stamps),
        )
        rows, length = np.zeros((2, len(pos)), np.int64), np.zeros(len(pos), np.int64)
        while len(active := np.flatnonzero(pos >= start)):
            if len(active) < len(pos):
                pos, start, stamp_rank, rows, length = (
                    array.take(active, axis=-1)
                    for array in (pos, start, stamp_rank, rows, length)
                )
            symbol = symbols.take(pos)
            is_known = self.symbol_ages.take(symbol) < stamp_rank
            prev_rows, rows = rows, self.transform.sorted_places(symbol, rows)
            length += 1
            failed = np.flatnonzero(~is_known | (self.ages.least(*rows) >= stamp_rank))

            # If a match can't be extended, truncate it to its parent LCP interval and retry the same symbol.
            low, high = prev_rows.take(failed, axis=1)
            boundary = np.where(
                self.common.take(low) >= self.common.take(high), low, high
            )
            can_truncate = is_known.take(failed) & (self.common.take(boundary) > 0)
            truncated = failed[can_truncate]
            boundary = boundary[can_truncate]
            restarted = failed[~can_truncate]
            rows[:, truncated], length[truncated] = (
                self.enclosing[:, boundary],
                self.common[boundary],
            )
            rows[:, restarted], length[restarted] = (
                self.symbol_rows[:, symbol[restarted]] * is_known[restarted],
                is_known[restarted],
            )
            match_lengths[pos] = length
            pos -= 1
            pos[truncated] += 1
        return match_lengths


class _RangeMinTree:
    """A segment tree for range minimum queries. Each level holds the pairwise minima of the level below."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self.levels.append(values)

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        minima = np.full(len(low), MAX_STAMP)
        query_ids = np.arange(len(low))
        for values in self.levels:
            if not len(active := np.flatnonzero(low < high)):
                break
            query_ids = query_ids.take(active)
            low = low.take(active)
            high = high.take(active)
            minima[query_ids] = np.minimum(
                minima.take(query_ids),
                np.minimum(values.take(low), values.take(high - 1)),
            )
            low, high = (low + 1) >> 1, high >> 1
        return minima


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP of each suffix and its predecessor.

    Each zero terminator is treated as a distinct symbol, so comparisons never cross into the next sequence.
    """
    is_terminator = text == 0
    ranks = [
        np.where(is_terminator, np.cumsum(is_terminator), text + is_terminator.sum())
    ]
    while True:
        rank = ranks[-1]
        prefix_length = 1 << len(ranks) - 1
        sort_keys = rank.astype(np.int64) << 32
        sort_keys[:-prefix_length] |= rank[prefix_length:]
        suffix_array = np.argsort(sort_keys)
        is_new_key = np.diff(sort_keys.take(suffix_array), prepend=-1) != 0
        if is_new_key.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = np.cumsum(is_new_key, dtype=np.int32)

    lcp = np.zeros(len(suffix_array[1:]), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (
            rank.take(suffix_array[:-1] + lcp) == rank.take(suffix_array[1:] + lcp)
        ) * (1 << level)
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _nearest_smaller_indices(values: np.ndarray, step: int) -> np.ndarray:
    """For each non-zero value, return the index of the nearest smaller value in the direction of ``step``."""
    nearest = np.arange(len(values), dtype=np.int32) + step
    unresolved = np.flatnonzero(values)
    while len(
        unresolved := unresolved[
            values.take(nearest.take(unresolved)) >= values.take(unresolved)
        ]
    ):
        nearest[unresolved] = nearest.take(nearest.take(unresolved))
    return nearest
