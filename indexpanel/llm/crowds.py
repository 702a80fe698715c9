"""Compute exact similarity links in dense near-duplicate clusters by delta-encoding members against a *centroid*.

The centroid is the set of shingles present in a majority of members. A member's differences are the shingles it is
missing or adds relative to the centroid. Their counts determine its *slack*, defined so that members ``a`` and ``b``
are linked if and only if::

    slack(a) + slack(b) + number of shared differences >= 0

Slack alone is therefore enough to link the cluster's *core* in linear time. It also prunes members with too few
differences to offset a negative slack. Only the remaining members are compared, using the differences that occur at
least twice. The encoding is compact enough for a tile to hold tens of thousands of members, so a cluster is split into
only as many tiles as are needed to give every task a block.

A poor centroid increases the number of comparisons but never affects the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    least,
    lit,
    mode,
    size,
    when,
)

from indexpanel.llm.arrays import (
    dense_ids,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_group,
)
from indexpanel.llm.chosen_path import SimilarityConfig
from indexpanel.llm.components import merge_labels
from indexpanel.llm.shingles import compute_shingle_sets
from indexpanel.llm.texts import iter_chunks
from indexpanel.llm.tiles import BLOCK_KEYS, LINKS_SCHEMA, assign_tiles, in_blocks
from indexpanel.operators.joins import adaptive_join, with_group_summary
from indexpanel.runtime import materialise, get_shuffle_partitions

# A tile holds at most about TILE_DIFFERENCES differences, including a fixed overhead of _SURCHARGE per member. Tiles
# may be made smaller to increase parallelism, down to TILE_MEMBERS members.
TILE_DIFFERENCES = 2_000_000
_SURCHARGE = 10
TILE_MEMBERS = 1000

# Batch sizes for comparing two tiles: members per strip, and distinct differences per matrix multiplication.
STRIP_MEMBERS, _COLUMNS_AT_ONCE = 512, 4096

# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
_TOLERANCE = 1e-7


def compute_dense_cluster_links(
    members: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return ``(node, label, links)`` for members with a ``text``. Tile 0 must be a bounded sample of each ``host``."""
    target_tiles = math.ceil(
        math.sqrt(2 * get_shuffle_partitions(members.sparkSession))
    )

    def compute_tile_count(is_selected: Column) -> Column:
        total_size = F.sum(
            when(is_selected, size("differences") + _SURCHARGE).otherwise(0)
        )
        tiles_for_parallelism = least(
            ceil(count_if(is_selected) / TILE_MEMBERS), lit(target_tiles)
        )
        return greatest(ceil(total_size / TILE_DIFFERENCES), tiles_for_parallelism)

    encoded = materialise(_delta_encode(members, config))
    marked = (
        encoded.withColumn("in_core", col("slack") >= 0)
        if count_links
        else materialise(_mark_star_cores(encoded))
    )
    blocks = in_blocks(
        assign_tiles(marked, compute_tile_count), "in_core", "slack", "differences"
    )
    return blocks.mapInArrow(_compare_blocks, LINKS_SCHEMA).union(
        _compute_core_links(marked.filter("in_core"))
    )


def _delta_encode(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with ``slack`` and ``differences`` (missing shingles' centroid indices, added ones' hashes)."""
    shingle_words = config.shingle_words
    overlap_ratio = config.threshold / (1 + config.threshold)

    @arrow_udf("binary")
    def compute_centroid(groups: pa.Array) -> pa.Array:
        centroids = []
        for group in groups:
            shingles, doc_freqs = np.unique(
                compute_shingle_sets(group.values, shingle_words)[0], return_counts=True
            )
            centroids.append(shingles[2 * doc_freqs > len(group)].tobytes())
        return pa.array(centroids)

    @arrow_udf("slack double, differences array<bigint>")
    def compute_delta(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        slacks, differences = [], []
        for chunk in iter_chunks(texts):
            shingles, offsets = compute_shingle_sets(texts[chunk], shingle_words)
            for doc_set, centroid_bytes in zip(
                np.split(shingles, offsets[1:-1]), centroids[chunk].to_pylist()
            ):
                centroid = np.frombuffer(centroid_bytes or b"", np.uint64)
                indices = np.searchsorted(doc_set, centroid)
                in_doc = doc_set.take(indices, mode="clip") == centroid
                slacks.append(
                    in_doc.sum()
                    - len(centroid) / 2
                    - overlap_ratio * len(doc_set)
                    + _TOLERANCE
                )
                differences.append(
                    np.append(
                        np.flatnonzero(~in_doc),
                        np.delete(doc_set, indices[in_doc]).view(np.int64),
                    )
                )
        difference_lists = list_array(
            sizes_to_offsets([*map(len, differences)]), np.concatenate(differences)
        )
        return pa.StructArray.from_arrays(
            [slacks, difference_lists], ["slack", "differences"]
        )

    samples = (
        members.filter(col("tile") == 0)
        .groupBy("host")
        .agg(collect_list("text").alias("texts"))
    )
    centroids = samples.select("host", compute_centroid("texts").alias("centre"))
    joined = adaptive_join(members, centroids, ["host"], "left", spread_by=["node"])
    base_cols = ("host", "node", "resident", "copies")
    return joined.select(
        *base_cols, compute_delta("text", "centre").alias("against")
    ).select(*base_cols, "against.*")


def _mark_star_cores(members: DataFrame) -> DataFrame:
    """Mark a core that is connected but not necessarily a clique, so it can include mutually dissimilar members.

    The member with the highest slack, usually the original document, is the hub of a *star* containing every member
    linked to it by slack alone. Clusters overlap, so a cluster's core is the star that covers the most of its members,
    even if that star's hub is in another cluster.
    """
    with_hub = with_group_summary(members, ["host"], F.max("slack").alias("hub"))
    stars = (
        with_hub.filter(col("slack") + col("hub") >= 0)
        .groupBy("node")
        .agg(F.min("host").alias("star"))
    )
    with_star = members.join(materialise(stars), "node", "left")
    with_mode = with_group_summary(
        with_star, ["host"], mode("star", deterministic=True).alias("largest")
    )
    return with_mode.select(
        *members.columns,
        coalesce(col("star") == col("largest"), lit(False)).alias("in_core"),
    )


def _compute_core_links(cores: DataFrame) -> DataFrame:
    is_resident = col("resident")
    copies = col("copies")
    totals = with_group_summary(
        cores,
        ["host"],
        F.min("node").alias("label"),
        F.sum(copies).alias("everyone"),
        F.sum(when(is_resident, copies).otherwise(0)).alias("residents"),
    )
    return totals.select(
        "node",
        "label",
        when(is_resident, col("everyone") - copies).otherwise(col("residents")),
    )


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, offsets in rebatch_by_group(batches, BLOCK_KEYS):
        for start, stop in pairwise(offsets):
            yield _ComparisonBlock(rows[start:stop]).links()


class _ComparisonBlock:
    """Members of one or two tiles, sorted by node, keeping only the differences shared by at least two members."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.slack, self.resident, self.in_core = (
            np.asarray(rows[name]) for name in ("slack", "resident", "in_core")
        )
        difference_ids = dense_ids(rows["differences"].flatten())
        shared = np.flatnonzero(np.bincount(difference_ids)[difference_ids] > 1)
        self.differences = difference_ids[shared]
        self.offsets = np.searchsorted(
            shared, sizes_to_offsets(rows["differences"].value_lengths().to_numpy())
        )
        self.sizes = np.diff(self.offsets)

    def links(self) -> pa.RecordBatch:
        nodes = self.rows["node"].to_numpy()
        copies = self.rows["copies"].to_numpy()
        labels = np.arange(len(nodes))
        link_counts = np.zeros_like(nodes)
        low, high = (self.rows[name][0].as_py() for name in ("low", "high"))
        strips = self._strips(low)
        strip_pairs = (
            combinations_with_replacement(strips, 2)
            if low == high
            else product(strips, self._strips(high))
        )
        for left_strip, right_strip in strip_pairs:
            left = self._in_reach(left_strip, right_strip)
            right = self._in_reach(right_strip, left_strip)
            adjacency = self._linked(left, right)
            if left_strip is right_strip:
                adjacency = np.triu(adjacency, 1)
            has_links = adjacency.any(axis=1)
            left = left[has_links]
            adjacency = adjacency[has_links]
            link_counts[left] += adjacency @ copies[right]
            link_counts[right] += np.einsum("i,ij->j", copies[left], adjacency)
            while (
                to_merge := (
                    adjacency := adjacency & (labels[left, None] != labels[right])
                ).any(axis=1)
            ).any():
                labels = merge_labels(
                    labels, left[to_merge], right[adjacency.argmax(axis=1)[to_merge]]
                )
                to_merge = adjacency.any(axis=0)
                labels = merge_labels(
                    labels, left[adjacency.argmax(axis=0)[to_merge]], right[to_merge]
                )
        return pa.record_batch(
            {"node": nodes, "label": nodes[labels], "links": link_counts}
        ).filter(link_counts > 0)

    def _strips(self, tile: int) -> list[np.ndarray]:
        """Split a tile into strips by slack, so that bounds alone can often resolve an entire pair of strips."""
        members = np.flatnonzero(self.rows["tile"].to_numpy() == tile)
        members = members[
            np.lexsort(
                [self.slack[members], self.in_core[members], self.resident[members]]
            )
        ]
        return [
            members[start : start + STRIP_MEMBERS]
            for start in range(0, len(members), STRIP_MEMBERS)
        ]

    def _in_reach(self, members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Prune members with no eligible candidate, or that could not link even if all their differences matched."""
        is_eligible = self.resident[members] | self.resident[candidates].any()
        is_eligible &= ~(self.in_core[members] & self.in_core[candidates].all())
        return members[
            is_eligible
            & (
                self.slack[members] + self.sizes[members] + self.slack[candidates].max()
                >= 0
            )
        ]

    def _linked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        margins = self.slack[left, None] + self.slack[right]
        if margins.size and self.slack[left].min() + self.slack[right].min() < 0:
            diffs = [
                self.differences[concat_ranges(self.offsets[side], self.sizes[side])]
                for side in (left, right)
            ]
            common = np.intersect1d(*diffs)
            for start in range(0, len(common), _COLUMNS_AT_ONCE):
                columns = common[start : start + _COLUMNS_AT_ONCE]
                margins += (
                    self._holdings(left, diffs[0], columns)
                    @ self._holdings(right, diffs[1], columns).T
                )
        is_eligible = (self.resident[left, None] | self.resident[right]) & ~(
            self.in_core[left, None] & self.in_core[right]
        )
        return is_eligible & (margins >= 0)

    def _holdings(
        self, members: np.ndarray, differences: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        col_indices = np.searchsorted(columns, differences)
        in_columns = columns.take(col_indices, mode="clip") == differences
        incidence = np.zeros((len(members), len(columns)), np.float32)
        incidence[
            np.repeat(np.arange(len(members)), self.sizes[members])[in_columns],
            col_indices[in_columns],
        ] = 1
        return incidence
