"""Assign points to their exact nearest codebook entries using a dual-tree traversal over the points and the codebook.

The bounding boxes of two nodes bound the distances between their members. A codebook node is pruned for a point node
once another entry is guaranteed to be closer to all of its points. A point node with only one candidate entry left is
assigned in bulk and contributes its cached sum without visiting its points. Per-point distances are computed only for
unresolved leaves. All arithmetic uses integers, so results don't depend on how the points are partitioned into trees.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from indexpanel.llm.arrays import concat_ranges

LEAF_SIZE = 16
_MAX_DISTANCE = np.iinfo(np.int64).max


class KDTree(NamedTuple):
    """A balanced k-d tree in which node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    Node ``n`` covers ``counts[n]`` rows of ``points`` from ``starts[n]``. ``order`` holds each point's input index.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray

    @staticmethod
    def over(points: np.ndarray, leaf_points: int = LEAF_SIZE) -> KDTree:
        """Build the tree one level at a time, splitting each node at the median of its widest dimension."""
        order, levels = np.arange(len(points)), []
        while True:
            bounds = np.arange((1 << len(levels)) + 1) * len(points) >> len(levels)
            starts, counts = bounds[:-1], np.diff(bounds)
            lows, highs, sums = (
                ufunc.reduceat(points, starts)
                for ufunc in (np.minimum, np.maximum, np.add)
            )
            levels.append((starts, counts, lows, highs, sums))
            if counts.max() <= leaf_points:
                return KDTree(points, order, *map(np.concatenate, zip(*levels)))
            node = np.repeat(np.arange(len(starts)), counts)
            split_dim = (highs - lows).argmax(axis=1)[node]
            permutation = np.argsort(
                node << 32
                | points[np.arange(len(points)), split_dim] - lows[node, split_dim]
            )
            points, order = points[permutation], order[permutation]

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[nodes], self.counts[nodes])

    def depth(self) -> int:
        return len(self.starts).bit_length() - 1

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for values in self:
            np.save(
                stream, values.astype(np.min_scalar_type(-np.abs(values).max() - 1))
            )
        return stream.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> KDTree:
        stream = io.BytesIO(data)
        return KDTree(*(np.load(stream).astype(np.int64) for _ in KDTree._fields))


class Assignment(NamedTuple):
    """Codebook entries for the nodes of ``tree`` assigned in bulk, and for the remaining points individually."""

    tree: KDTree
    nodes: np.ndarray
    node_entries: np.ndarray
    points: np.ndarray
    point_entries: np.ndarray

    def totals(self, n_entries: int) -> np.ndarray:
        """Return one row per codebook entry: the count of its assigned points, followed by their vector sum."""
        tree = self.tree
        totals = np.zeros((n_entries, 1 + self.tree.points.shape[1]), np.int64)
        np.add.at(
            totals,
            self.node_entries,
            np.column_stack([tree.counts[self.nodes], tree.sums[self.nodes]]),
        )
        np.add.at(
            totals,
            self.point_entries,
            np.insert(tree.points[self.points], 0, 1, axis=1),
        )
        return totals

    def entries(self) -> np.ndarray:
        """Return the codebook index assigned to each point, in input order."""
        tree = self.tree
        entries = np.empty(len(self.tree.points), np.int64)
        entries[tree.order[tree.members(self.nodes)]] = np.repeat(
            self.node_entries, tree.counts[self.nodes]
        )
        entries[tree.order[self.points]] = self.point_entries
        return entries


def assign(tree: KDTree, codebook: np.ndarray) -> Assignment:
    """Assign each point to its nearest entry by squared Euclidean distance, breaking ties by lowest index."""
    extent = np.maximum(tree.highs[0], codebook.max(axis=0)) - np.minimum(
        tree.lows[0], codebook.min(axis=0)
    )
    if sum(width * width for width in extent.tolist()) >= _MAX_DISTANCE:
        raise OverflowError("Squared distances exceed 64 bits; use a smaller scale")
    unique_indices = np.unique(codebook, axis=0, return_index=True)[1]
    entry_tree = KDTree.over(codebook[unique_indices], leaf_points=1)
    first_entry = unique_indices[entry_tree.order[entry_tree.starts]]

    nodes = candidates = np.zeros(1, np.int64)
    resolved = []
    for level in range(max(tree.depth(), entry_tree.depth(), 1)):
        if level < tree.depth():
            nodes, candidates = _expand_children(tree, nodes, candidates)
        if level < entry_tree.depth():
            candidates, nodes = _expand_children(entry_tree, candidates, nodes)
        gap_below = entry_tree.lows[candidates] - tree.highs[nodes]
        gap_above = tree.lows[nodes] - entry_tree.highs[candidates]
        upper_bounds = np.full(len(tree.starts), _MAX_DISTANCE)
        np.minimum.at(
            upper_bounds, nodes, squared_norms(np.minimum(gap_below, gap_above))
        )
        within_bound = (
            squared_norms(np.maximum(gap_below, gap_above).clip(min=0))
            <= upper_bounds[nodes]
        )
        nodes = nodes[within_bound]
        candidates = candidates[within_bound]
        is_resolved = np.bincount(nodes, entry_tree.counts[candidates])[nodes] == 1
        resolved.append((nodes[is_resolved], first_entry[candidates[is_resolved]]))
        nodes = nodes[~is_resolved]
        candidates = candidates[~is_resolved]
    return Assignment(
        tree,
        *map(np.concatenate, zip(*resolved)),
        *_assign_leaf_points(tree, codebook, nodes, first_entry[candidates]),
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _expand_children(
    tree: KDTree, nodes: np.ndarray, paired_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    children = (2 * nodes[:, None] + [1, 2]).ravel()
    is_nonempty = tree.counts[children] > 0
    return children[is_nonempty], np.repeat(paired_nodes, 2)[is_nonempty]


def _assign_leaf_points(
    tree: KDTree, codebook: np.ndarray, leaves: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign the points in each unresolved leaf by brute-force search over its remaining candidate entries."""
    min_distances = np.full(len(tree.points), _MAX_DISTANCE)
    nearest = np.full(len(tree.points), -1)
    for entry in np.unique(candidates):
        points = tree.members(leaves[candidates == entry])
        distances = squared_norms(tree.points.take(points, axis=0) - codebook[entry])
        is_nearer = distances < min_distances[points]
        min_distances[points[is_nearer]], nearest[points[is_nearer]] = (
            distances[is_nearer],
            entry,
        )
    return np.flatnonzero(nearest >= 0), nearest[nearest >= 0]
