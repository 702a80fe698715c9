"""Minimum edit distance between a pattern of any length and any substring of a text.

Each column of the dynamic programming (DP) matrix is encoded as bit vectors of positive and negative deltas (Myers,
1999). Long patterns are processed in strips of rows, each limited to the band of columns that an alignment within the
maximum distance can reach.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate, chain, pairwise, repeat

import numpy as np

STRIP_ROWS = 2048


def bounded_edit_distance(
    pattern: np.ndarray, text: np.ndarray, max_distance: int
) -> int | None:
    """Return the exact substring edit distance for two symbol arrays, or ``None`` if it exceeds ``max_distance``."""
    if text.tobytes().find(pattern.tobytes()) % text.itemsize == 0:
        return 0
    rows = pattern.tolist()
    columns = text.tolist()
    slack = len(text) - len(pattern) + max_distance
    # Bigram filter: a single edit changes at most two bigrams.
    text_bigrams = set(pairwise(columns))
    if (
        slack < 0
        or sum(map(text_bigrams.__contains__, pairwise(rows)))
        < len(rows) - 1 - 2 * max_distance
    ):
        return None

    # The row above a strip is stored as its distance at `start_col` plus the horizontal deltas to the right of it.
    start_col = 0
    distance = 0
    deltas = [0] * len(columns)
    for start_row in range(0, len(rows), STRIP_ROWS):
        strip = rows[start_row : start_row + STRIP_ROWS]
        skipped_cols = max(start_row - max_distance, 0) - start_col
        start_col = start_col + skipped_cols
        distance = distance + sum(deltas[:skipped_cols]) + len(strip)
        deltas = _process_strip(
            strip,
            columns[start_col : start_row + len(strip) + slack],
            chain(deltas[skipped_cols:], repeat(1)),
        )
        if (min_distance := min(accumulate(deltas, initial=distance))) > max_distance:
            return None
    return min_distance


def _process_strip(
    strip: list[int], columns: list[int], deltas_above: Iterable[int]
) -> list[int]:
    """Return the horizontal deltas along the last row of a strip."""
    match_masks = {}
    full_mask = (1 << len(strip)) - 1
    last_row = len(strip) - 1
    for row, symbol in enumerate(strip):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << row
    v_pos, v_neg, deltas = full_mask, 0, []
    for symbol, delta in zip(columns, deltas_above):
        matches = match_masks.get(symbol, 0)
        x_vertical = matches | v_neg
        matches = matches | (delta < 0)
        x_horizontal = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = v_neg | (~(x_horizontal | v_pos) & full_mask)
        h_neg = v_pos & x_horizontal
        deltas.append((h_pos >> last_row) - (h_neg >> last_row))
        h_pos = h_pos << 1 | (delta > 0)
        h_neg = h_neg << 1 | (delta < 0)
        v_pos = (h_neg | ~(x_vertical | h_pos)) & full_mask
        v_neg = h_pos & x_vertical
    return deltas
