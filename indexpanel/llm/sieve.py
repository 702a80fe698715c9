"""Size-bounded Bloom filters, used to avoid shuffling hashes that are definitely absent from a table."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    explode,
    expr,
    shiftleft,
    shiftrightunsigned,
)

# Caps a filter at 32 MB. Past roughly ten million hashes the false positive rate rises, but there are no false negatives.
MOST_CELL_BITS = 22

# A hash's leading bits select a 64-bit cell. The six hash bits at each of these offsets select one bit in that cell.
_BIT_PLACES = (16, 22, 28, 34)

# A grouped filter has one group for each bit of a cell.
GROUPS = 64


class BloomFilter(NamedTuple):
    cells: np.ndarray

    @staticmethod
    def of(hashes: DataFrame, expected_count: int) -> BloomFilter:
        """Build a filter on the cluster from a single-column DataFrame of about ``expected_count`` 64-bit hashes."""
        cell_bits = _cell_bits(expected_count)
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in _BIT_PLACES
            )
        )
        return BloomFilter(
            _build_cells(hashes.toDF("hash").withColumn("bits", mask), cell_bits)
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the table."""
        cells = _lookup_cells(self.cells, hashes)
        candidates = np.flatnonzero(cells >> (hashes >> _BIT_PLACES[0] & 63) & 1)
        masks = reduce(
            or_,
            (1 << (hashes.take(candidates) >> shift & 63) for shift in _BIT_PLACES[1:]),
        )
        return candidates[cells.take(candidates) & masks == masks]


class GroupedBloomFilter(NamedTuple):
    """One Bloom filter per group of a table, interleaved so that two lookups test membership in all groups."""

    cells: np.ndarray

    @staticmethod
    def of(hashes: DataFrame, expected_count: int) -> GroupedBloomFilter:
        """Build the filters on the cluster from about ``expected_count`` rows of 64-bit ``hash`` and ``group``."""
        hash_halves = explode(array("hash", shiftleft("hash", 32))).alias("hash")
        group_mask = expr("shiftleft(1L, int(group))").alias("bits")
        return GroupedBloomFilter(
            _build_cells(
                hashes.select(hash_halves, group_mask), _cell_bits(2 * expected_count)
            )
        )

    def groups(self, hashes: np.ndarray) -> np.ndarray:
        """Return, for each hash, a bitmask of the groups that may contain it."""
        return _lookup_cells(self.cells, hashes) & _lookup_cells(
            self.cells, hashes << 32
        )


def _cell_bits(expected_count: int) -> int:
    return min(max(expected_count.bit_length(), 1), MOST_CELL_BITS)


def _build_cells(rows: DataFrame, cell_bits: int) -> np.ndarray:
    """Build the cell array by OR-ing each row's ``bits`` into the cell selected by its ``hash``."""
    populated = (
        rows.groupBy(shiftrightunsigned("hash", 64 - cell_bits))
        .agg(bit_or("bits"))
        .toArrow()
    )
    cells = np.zeros(1 << cell_bits, np.int64)
    cells[populated[0].to_numpy()] = populated[1].to_numpy()
    return cells.view(np.uint64)


def _lookup_cells(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return cells.take((hashes >> 65 - len(cells).bit_length()).view(np.int64))
