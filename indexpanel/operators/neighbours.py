"""Approximate k-nearest-neighbour search on the array column ``path``, scaling roughly linearly with the point count.

Each distinct path gets its initial neighbours from the leaves of a few random-projection trees. NN-Descent (Dong,
Charikar and Li, 2011) then refines the lists until they converge, comparing each path's neighbours with each other,
since a neighbour's neighbour is likely to be close too. Every step processes all points, in groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from indexpanel.operators.joins import join_summary
from indexpanel.operators.ranking import with_global_row_number
from indexpanel.runtime import (
    limit_arrow_batch_size,
    materialise,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

_TREE_DEPTH = 62


def find_nearest_neighbours(
    points: DataFrame,
    id_col: str,
    k: int,
    *,
    breadth: int = 30,
    tolerance: float = 0.01,
    trees: int = 4,
    leaf_size: int = 1024,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``position``, ``peer`` and exact Euclidean ``distance``.

    ``id_col`` is a unique string column. The search keeps ``breadth`` candidates per path; larger values improve
    recall. It stops when an iteration changes at most a ``tolerance`` fraction of the results. If all paths fit in one
    leaf, the result is exact. ``comparisons`` is incremented by the number of distances computed.
    """
    points = materialise(points.select(col(id_col).alias("name"), "path"))
    # Ties are broken by name, so only the first k + 1 points with identical paths can be selected as neighbours.
    eligible_points = _top_n_per_group(points, "path", ["name"], k + 1)
    distinct_paths = eligible_points.groupBy("path").agg(
        collect_list("name").alias("names")
    )
    nodes = with_global_row_number(distinct_paths, ["path"]).withColumnRenamed(
        "position", "node"
    )
    num_nodes = nodes.count()
    refine = partial(_refine_neighbours, max(breadth, k), comparisons)

    links = refine(_build_tree_leaves(nodes, num_nodes, trees, leaf_size), None)
    while (
        num_nodes > leaf_size
        and links.filter(col("is_new") & (col("position") <= k)).count()
        > tolerance * k * num_nodes
    ):
        links = refine(_build_candidate_groups(nodes, links, max(breadth, k)), links)
    return _expand_links_to_points(
        points, nodes, links.filter(col("position") <= k), k
    ).withColumnRenamed("name", id_col)


def _top_n_per_group(
    df: DataFrame, group_col: str, order_by: list[str], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows per group. Spark also applies the limit before the shuffle, which avoids skew."""
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def _build_tree_leaves(
    nodes: DataFrame, num_nodes: int, num_trees: int, leaf_size: int
) -> DataFrame:
    """Sort the paths by their random-hyperplane hash in each tree, and split them into equal-sized leaves."""
    members = nodes.select(
        "node", "path", lit(True).alias("is_new"), lit(np.inf).alias("radius")
    )
    if num_nodes <= leaf_size:
        return members.withColumn("group", lit(0))
    coordinate_means = nodes.select(posexplode("path")).groupBy("pos").agg(avg("col"))
    centroid = np.array([mean for _, mean in sorted(coordinate_means.collect())])
    hyperplanes = np.random.default_rng(0).normal(
        size=(len(centroid), num_trees * _TREE_DEPTH)
    )

    @arrow_udf("array<bigint>")
    def hash_paths(paths: pa.Array) -> pa.Array:
        sign_bits = ((_to_matrix(paths) - centroid) @ hyperplanes > 0).reshape(
            -1, _TREE_DEPTH
        )
        return pa.ListArray.from_arrays(
            np.arange(len(paths) + 1) * num_trees,
            sign_bits @ (1 << np.arange(_TREE_DEPTH)),
        )

    hashed_df = members.select(
        "*", posexplode(hash_paths("path")).alias("tree", "branch")
    )
    leaves_per_tree = -(-num_nodes // leaf_size)
    leaf_id = floor((col("position") - 1) / num_nodes * leaves_per_tree)
    return with_global_row_number(hashed_df, ["tree", "branch", "node"]).withColumn(
        "group", leaf_id
    )


def _build_candidate_groups(
    nodes: DataFrame, links: DataFrame, breadth: int
) -> DataFrame:
    """Group each node's neighbours with its reverse neighbours, salting high in-degree nodes into several groups."""
    salt_counts = links.groupBy(col("peer").alias("hub")).agg(
        ceil(count("*") / (2 * breadth)).alias("parts")
    )
    edges = links.select(
        col("node").alias("hub"),
        col("peer").alias("node"),
        "is_new",
        lit(True).alias("listed"),
    )
    edges = edges.union(links.select("peer", "node", "is_new", lit(False)))
    all_salts = sequence(lit(0), coalesce("parts", lit(1)) - 1)
    node_salt = array(pmod(xxhash64("node"), "parts"))
    members = join_summary(edges, salt_counts, ["hub"], "left").withColumn(
        "part", explode(when(col("listed"), all_salts).otherwise(node_salt))
    )
    radius = when(count("*") == breadth, F.max("distance")).otherwise(np.inf)
    nodes_with_radius = nodes.select("node", "path").join(
        links.groupBy("node").agg(radius.alias("radius")), "node"
    )
    return join_summary(members, nodes_with_radius, ["node"]).withColumn(
        "group", struct("hub", "part")
    )


def _refine_neighbours(
    breadth: int,
    comparisons: Accumulator | None,
    members: DataFrame,
    links: DataFrame | None,
) -> DataFrame:
    """Compare nodes within each ``group``, merge the results with ``links`` and keep each node's nearest ``breadth``."""
    limit_arrow_batch_size(members.sparkSession)
    groups = members.repartition(
        get_shuffle_partitions(members.sparkSession), "group"
    ).groupBy("group")
    collected_df = groups.agg(
        collect_list(struct("node", "path", "radius", "is_new")).alias("members")
    )
    new_links = collected_df.mapInArrow(
        partial(_find_closer_neighbours, breadth, comparisons),
        "node bigint, peer bigint, distance double",
    )
    candidates = new_links.withColumn("is_new", lit(True))
    if links is not None:
        candidates = candidates.union(links.select(*new_links.columns, lit(False)))
    merged_links = candidates.groupBy("node", "peer").agg(
        F.min("distance").alias("distance"), F.min("is_new").alias("is_new")
    )
    return materialise(
        _top_n_per_group(merged_links, "node", ["distance", "peer"], breadth)
    )


def _find_closer_neighbours(
    breadth: int, comparisons: Accumulator | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, group_ids = (
            batch["members"].flatten(),
            batch["members"].value_parent_indices().to_numpy(),
        )
        nodes, radii, is_new = (
            members.field(name).to_numpy(False) for name in ("node", "radius", "is_new")
        )
        paths = _to_matrix(members.field("path"))

        # Deduplicate nodes within each group. New nodes sort first, so a node is new if any of its duplicates is.
        order = np.lexsort([nodes, ~is_new, group_ids])
        order = order[_unique_pair_indices(group_ids[order], nodes[order])]
        pairs_by_group = []
        for group in np.split(order, np.flatnonzero(np.diff(group_ids[order])) + 1):
            num_new = np.count_nonzero(is_new[group])
            pairs_by_group.append(
                group[_find_closer_pairs(paths[group], radii[group], num_new, breadth)]
            )
            if comparisons is not None:
                comparisons.add(int(num_new) * len(group))
        pairs = np.concatenate(pairs_by_group)
        node_idx, peer_idx = pairs[_unique_pair_indices(*nodes[pairs].T)].T
        deltas = (
            coordinate[node_idx] - coordinate[peer_idx]
            for coordinate in np.ascontiguousarray(paths.T)
        )
        distances = np.sqrt(sum(delta * delta for delta in deltas))
        yield pa.record_batch(
            [nodes[node_idx], nodes[peer_idx], distances], ["node", "peer", "distance"]
        )


def _find_closer_pairs(
    paths: np.ndarray, radii: np.ndarray, num_new: int, breadth: int
) -> np.ndarray:
    """Return index pairs of each path and its nearest neighbours within its radius.

    Only pairs involving one of the first ``num_new`` paths are considered; the rest have already been compared.
    """
    centred = paths - paths[0]
    sq_norms = (centred**2).sum(axis=1)
    sq_distances = np.full((len(paths), len(paths)), np.inf)
    sq_distances[:num_new] = (
        sq_norms[:num_new, None] + sq_norms - 2 * centred[:num_new] @ centred.T
    )
    sq_distances[num_new:, :num_new] = sq_distances[:num_new, num_new:].T
    np.fill_diagonal(sq_distances, np.inf)
    is_candidate = sq_distances < radii[:, None] ** 2
    if is_candidate.sum(axis=1).max() > breadth:
        is_candidate &= (
            sq_distances
            <= np.partition(sq_distances, breadth - 1)[:, breadth - 1, None]
        )
    return np.argwhere(is_candidate)


def _unique_pair_indices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the first occurrence of each ``(left, right)`` pair."""
    order = np.lexsort([right, left])
    return np.sort(
        order[
            (np.diff(left[order], prepend=-1) != 0)
            | (np.diff(right[order], prepend=-1) != 0)
        ]
    )


def _expand_links_to_points(
    points: DataFrame, nodes: DataFrame, links: DataFrame, k: int
) -> DataFrame:
    """Expand links between distinct paths into neighbours per point. Points with an identical path rank first."""
    links_with_self = links.select("node", "peer", "distance").union(
        nodes.select("node", "node", lit(0.0))
    )
    peer_names = nodes.select(col("node").alias("peer"), explode("names").alias("name"))
    nearest = F.slice(sort_array(collect_list(struct("distance", "name"))), 1, k + 1)
    neighbour_lists = (
        join_summary(links_with_self, peer_names, ["peer"])
        .groupBy("node")
        .agg(nearest.alias("nearest"))
        .join(nodes, "node")
    )

    def is_not_self(peer: Column) -> Column:
        return peer["name"] != col("name")

    return (
        join_summary(points, neighbour_lists.select("path", "nearest"), ["path"])
        .select("name", posexplode(F.slice(F.filter("nearest", is_not_self), 1, k)))
        .select(
            "name",
            (col("pos") + 1).alias("position"),
            col("col.name").alias("peer"),
            "col.distance",
        )
    )


def _to_matrix(paths: pa.Array) -> np.ndarray:
    return paths.flatten().to_numpy().reshape(len(paths), -1)
