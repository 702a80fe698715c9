"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Each block subtracts its minimum and bit-packs the residuals at the width needed by a given percentile of them. The few
residuals that need more bits are patched from an exception list. All fields are little-endian::

    minimum          4 bytes
    width            1 byte
    exception count  1 byte
    exception size   1 byte
    low bits         width * 16 bytes, as bit planes: bit 0 of all 128 values, then bit 1, and so on
    exceptions       per exception: its index in the block (1 byte) and its high bits (exception size bytes)

The last block is padded with its last value. An index of block offsets allows random access to any block.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from indexpanel.llm.arrays import sizes_to_offsets

BLOCK_SIZE = 128

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_size", "u1"),
    ]
)
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high_bits", "<u4")])


class PackedArray(NamedTuple):
    """A PFOR-encoded array of ``length`` values. Block ``n`` is ``data[block_starts[n]:block_starts[n + 1]]``."""

    length: int
    block_starts: np.ndarray
    data: bytes


def encode(values: np.ndarray, percentile: float = 90) -> PackedArray:
    """Encode ``values`` so that at least ``percentile`` per cent of each block fits without an exception."""
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
        - sorted_blocks[:, 0]
    )
    residuals = blocks - sorted_blocks[:, :1]
    high_bits = residuals >> headers["width"][:, None]
    is_exception = high_bits != 0
    headers["exceptions"] = is_exception.sum(axis=1)
    headers["exception_size"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    frames = _Frames(headers)
    for bit in range(frames.planes.shape[1]):
        frames.planes[:, bit] = np.packbits(
            residuals & np.uint32(1 << bit) != 0, axis=1, bitorder="little"
        )
    exception_indices = np.flatnonzero(is_exception)
    frames.exceptions["place"][frames.listed] = exception_indices % BLOCK_SIZE
    frames.exceptions["high_bits"][frames.listed] = high_bits.take(exception_indices)
    return PackedArray(
        len(values),
        sizes_to_offsets(frames.stored.sum(axis=1)),
        frames.bytes[frames.stored].tobytes(),
    )


def decode(packed: PackedArray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    stop = packed.length if stop is None else min(stop, packed.length)
    if start >= stop:
        return np.zeros(0, np.uint32)
    data = np.frombuffer(packed.data, np.uint8)
    block_starts = packed.block_starts[
        start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2
    ]
    headers = (
        data[block_starts[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    frames = _Frames(headers)
    frames.bytes[frames.stored] = data[block_starts[0] : block_starts[-1]]

    values = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(frames.planes.shape[1])):
        values += values
        values += np.unpackbits(frames.planes[:, bit], axis=1, bitorder="little")
    block_indices = np.nonzero(frames.listed)[0]
    patches = frames.exceptions[frames.listed]
    values[block_indices, patches["place"]] |= (
        patches["high_bits"] << headers["width"][block_indices]
    )
    values += headers["minimum"][:, None]
    return values.ravel()[start % BLOCK_SIZE :][: stop - start]


class _Frames:
    """Blocks padded to fixed-width rows for vectorised processing, with a mask of the bytes to serialise."""

    def __init__(self, headers: np.ndarray):
        n_blocks, max_width, max_exceptions = len(headers), *(
            int(headers[field].max(initial=0)) for field in ("width", "exceptions")
        )
        row_dtype = [
            ("header", _HEADER_DTYPE),
            ("planes", "u1", (max_width, _PLANE_BYTES)),
            ("exceptions", _EXCEPTION_DTYPE, (max_exceptions,)),
        ]
        rows = np.zeros(n_blocks, row_dtype)
        rows["header"] = headers
        self.planes = rows["planes"]
        self.exceptions = rows["exceptions"]
        self.bytes = rows.view(np.uint8).reshape(n_blocks, rows.itemsize)
        self.listed = np.arange(max_exceptions) < headers["exceptions"][:, None]
        exception_byte_mask = (
            np.arange(_EXCEPTION_DTYPE.itemsize)
            <= headers["exception_size"][:, None, None]
        )
        self.stored = np.hstack(
            [
                np.ones((n_blocks, _HEADER_DTYPE.itemsize), bool),
                (np.arange(max_width) < headers["width"][:, None]).repeat(
                    _PLANE_BYTES, axis=1
                ),
                (self.listed[:, :, None] & exception_byte_mask).reshape(
                    n_blocks, max_exceptions * _EXCEPTION_DTYPE.itemsize
                ),
            ]
        )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
