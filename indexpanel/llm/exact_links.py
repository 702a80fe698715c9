"""Verify near-duplicate candidates on their full texts, and count each shingle set's links without listing the pairs.

The sets in a candidate cluster are grouped under a *host* cluster. Each host is split into tiles of bounded size, which
are compared in parallel across executors. This replicates each text once per tile, so it is only used for hosts with
few tiles. Larger hosts are treated as dense clusters, whose texts are not shuffled again: see
:mod:`indexpanel.llm.crowds`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, when

from indexpanel.llm.arrays import slice_by_size, rebatch_by_group
from indexpanel.llm.chosen_path import SimilarityConfig
from indexpanel.llm.components import merge_labels
from indexpanel.llm.crowds import compute_dense_cluster_links
from indexpanel.llm.shingles import compute_shingle_sets, jaccard_matrix
from indexpanel.llm.texts import CHUNK_BYTES, sanitise_text
from indexpanel.llm.tiles import BLOCK_KEYS, LINKS_SCHEMA, assign_tiles, in_blocks
from indexpanel.operators.joins import (
    join_summary,
    prefilter_by_keys,
    with_group_summary,
)
from indexpanel.runtime import materialise

# Approximate number of shingles per tile. Each set adds a fixed overhead, which caps the number of small sets per tile.
TILE_SHINGLES = 400_000
_SURCHARGE = 1000

# Hosts with more tiles than this are processed as dense clusters. Both paths produce the same links.
CROWD_TILES = 4


def compute_exact_links(
    clusters_df: DataFrame,
    sets_df: DataFrame,
    texts: DataFrame,
    search: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Return ``(node, label, links)`` rows: the ID of a lower set connected to the node, and a partial link count.

    ``sets_df`` holds each ``node``'s ``size``, its number of ``copies``, and its representative ``row`` in ``texts``.
    If ``count_links`` is false, only the labels are meaningful, and sets already known to be connected are not compared.
    """
    tiles_df = materialise(
        assign_tiles(_assign_host_clusters(clusters_df, sets_df), _count_tiles)
    )
    members_df = _join_texts(tiles_df, texts)
    is_dense = col("tiles") > CROWD_TILES
    if not tiles_df.filter(is_dense).count():
        return _compare_texts(members_df, search)
    members_df = materialise(members_df)
    dense_links_df = compute_dense_cluster_links(
        members_df.filter(is_dense), search, count_links
    )
    return _compare_texts(members_df.filter(~is_dense), search).union(dense_links_df)


def _assign_host_clusters(clusters_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Assign sets to hosts so that each pair in a cluster is compared exactly once, even though clusters overlap.

    A set is ``resident`` in its ``home``, the lowest-labelled cluster it belongs to. It is also replicated to every
    lower home of the sets it shares a cluster with. A pair only counts at a host where at least one of them is resident.
    """
    with_home_df = with_group_summary(
        clusters_df, ["node"], F.min("label").alias("home")
    )
    hosts_df = with_home_df.select("label", col("home").alias("host")).distinct()
    return (
        join_summary(with_home_df, hosts_df, ["label"])
        .filter(col("host") <= col("home"))
        .select("node", "host", (col("host") == col("home")).alias("resident"))
        .distinct()
        .join(sets_df, "node")
        .select(
            "node",
            "host",
            "resident",
            "row",
            "copies",
            "size",
            lit(False).alias("in_core"),
        )
    )


def _count_tiles(chosen: Column) -> Column:
    tile_fraction = least((col("size") + _SURCHARGE) / TILE_SHINGLES, lit(0.5)).cast(
        "decimal(9, 8)"
    )
    return ceil(F.sum(when(chosen, tile_fraction).otherwise(0)))


def _join_texts(assignments_df: DataFrame, texts: DataFrame) -> DataFrame:
    filtered_texts_df = prefilter_by_keys(
        texts, assignments_df, ["row"]
    ).dropDuplicates(["row"])
    return assignments_df.join(filtered_texts_df, "row").withColumn(
        "text", sanitise_text("text")
    )


def _compare_texts(members_df: DataFrame, search: SimilarityConfig) -> DataFrame:
    return in_blocks(members_df, "text").mapInArrow(
        partial(_compare_blocks, search), LINKS_SCHEMA
    )


def _compare_blocks(
    search: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, offsets in rebatch_by_group(batches, BLOCK_KEYS):
        block_bytes = np.add.reduceat(
            pc.binary_length(rows["text"]).to_numpy(), offsets[:-1]
        )
        for chunk in slice_by_size(block_bytes, CHUNK_BYTES):
            bounds = offsets[chunk.start : chunk.stop + 1]
            yield _count_links(search, rows[bounds[0] : bounds[-1]], bounds - bounds[0])


def _count_links(
    search: SimilarityConfig, rows: pa.RecordBatch, block_offsets: np.ndarray
) -> pa.RecordBatch:
    shingles, offsets = compute_shingle_sets(rows["text"], search.shingle_words)
    nodes, tiles, copies, low_tiles, high_tiles = (
        rows[name].to_numpy() for name in ("node", "tile", "copies", "low", "high")
    )
    is_resident = rows["resident"].to_numpy(zero_copy_only=False)
    labels = np.empty_like(nodes)
    link_counts = np.empty_like(nodes)
    for start, stop in pairwise(block_offsets):
        block = slice(start, stop)
        bounds = offsets[start : stop + 1]
        adjacency = (
            jaccard_matrix(shingles[bounds[0] : bounds[-1]], bounds - bounds[0])
            >= search.threshold
        )
        group_ids = (
            nodes[block] if low_tiles[start] == high_tiles[start] else tiles[block]
        )
        adjacency &= group_ids[:, None] != group_ids
        adjacency &= is_resident[block, None] | is_resident[block]
        link_counts[block] = adjacency @ copies[block]
        labels[block] = nodes[block][
            merge_labels(np.arange(stop - start), *np.nonzero(adjacency))
        ]
    return pa.RecordBatch.from_pydict(
        {"node": nodes, "label": labels, "links": link_counts}
    ).filter(link_counts > 0)
