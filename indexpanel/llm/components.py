"""Connected components: a local implementation for NumPy arrays and a distributed one for edge DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from indexpanel.operators.joins import join_summary
from indexpanel.runtime import materialise


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each ``(left, right)`` index pair, labelling each component by its minimum index."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node ID in its component, given ``(node, label)`` edges with ``label <= node``.

    The minimum node itself is omitted from the result. In each iteration, a node takes its minimum label as its parent
    and is repointed to its grandparent (pointer jumping), while its other edges are rewired to the parents of their
    endpoints. This halves path lengths and never increases the edge count.
    """
    node, label = col("node"), col("label")
    edges = edges.filter(label < node).select("node", "label")
    while True:
        parents = edges.groupBy("node").agg(F.min("label").alias("parent"))
        joined = join_summary(
            join_summary(edges, parents, ["node"]),
            parents.toDF("label", "above"),
            ["label"],
            "left",
        )
        src = when(label == col("parent"), node).otherwise(col("parent"))
        dst = coalesce("above", "label")
        updated_edges = (
            joined.filter(src != dst)
            .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("label"))
            .agg(bool_or((src != node) | (dst != label)).alias("changed"))
        )
        updated_edges = materialise(updated_edges)
        edges = updated_edges.drop("changed")
        if not updated_edges.filter("changed").count():
            return edges
