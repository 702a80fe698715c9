"""K-means clustering on the array column ``path``."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
    zip_with,
)

from indexpanel.functions.columns import collection_literal
from indexpanel.runtime import materialise, get_shuffle_partitions

_MAX_ITERATIONS = 100


def squared_distance(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: (a - b) * (a - b)),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def cluster(points: DataFrame, k: int, *, seed: int = 0) -> DataFrame:
    """Add each point's 0-based ``cluster`` and its ``distance`` to that cluster's centroid.

    Empty clusters are reseeded with the farthest path, so all ``k`` are used as long as there are at least ``k``
    distinct paths. Assignments are reproducible across runs.
    """
    points = materialise(points)
    if points.isEmpty():
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    # The default solver fails when there are fewer than k distinct points.
    k_means = KMeans(
        k=k,
        solver="row",
        tol=1e-3,
        maxIter=_MAX_ITERATIONS,
        seed=seed,
        weightCol="copies",
    )
    model = k_means.fit(_build_training_set(points)).setPredictionCol("cluster")
    assigned = model.transform(
        points.withColumn("features", array_to_vector("path"))
    ).drop("features")
    centroids = _means(assigned)
    for empty_id in sorted(set(range(k)) - centroids.keys()):
        if (path := _find_farthest_path(assigned, centroids)) is None:
            break
        is_seed = col("path") == collection_literal(path, "array<double>")
        assigned, centroids = _run_lloyd_iterations(
            assigned.withColumn(
                "cluster", when(is_seed, empty_id).otherwise(col("cluster"))
            )
        )
    return assigned.withColumn("distance", _distance_to_assigned_centroid(centroids))


def _build_training_set(points: DataFrame) -> DataFrame:
    """Deduplicate paths and weight them by count, then repartition and sort so seeded fits ignore input order."""
    path_counts = points.groupBy("path").agg(count("*").alias("copies"))
    ordered = path_counts.repartition(
        get_shuffle_partitions(points.sparkSession), "path"
    ).sortWithinPartitions("path")
    return ordered.select(array_to_vector("path").alias("features"), "copies")


def _means(assigned: DataFrame) -> dict[int, list[float]]:
    coordinates = (
        assigned.select("cluster", posexplode("path"))
        .groupBy("cluster", "pos")
        .agg(avg("col"))
    )
    centroids = {}
    for cluster_id, _, mean in sorted(coordinates.collect()):
        centroids.setdefault(cluster_id, []).append(mean)
    return centroids


def _distance_to_centroid(
    centroids: dict[int, list[float]], cluster_id: Column
) -> Column:
    centroid_array = collection_literal(
        [centroids.get(i) for i in range(max(centroids) + 1)], "array<array<double>>"
    )
    return sqrt(squared_distance(col("path"), get(centroid_array, cluster_id)))


def _distance_to_assigned_centroid(centroids: dict[int, list[float]]) -> Column:
    return _distance_to_centroid(centroids, col("cluster"))


def _find_farthest_path(
    assigned: DataFrame, centroids: dict[int, list[float]]
) -> list[float] | None:
    """Find the path farthest from its centroid, skipping single-path clusters, which moving it would empty."""
    farthest = F.max(struct(_distance_to_assigned_centroid(centroids), "path")).alias(
        "farthest"
    )
    clusters = assigned.groupBy("cluster").agg(
        farthest, (F.min("path") != F.max("path")).alias("is_varied")
    )
    return clusters.filter("is_varied").agg(F.max("farthest").path).first()[0]


def _run_lloyd_iterations(
    assigned: DataFrame,
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Reassign points to their nearest centroid until convergence, stopping early if a cluster would become empty."""
    centroids = _means(assigned)
    for _ in range(_MAX_ITERATIONS):
        distances = [
            struct(_distance_to_centroid(centroids, lit(i)), lit(i).alias("number"))
            for i in centroids
        ]
        reassigned = assigned.withColumn("cluster", array_min(array(*distances)).number)
        prev_centroids, centroids = centroids, _means(reassigned)
        if centroids.keys() != prev_centroids.keys():
            return assigned, prev_centroids
        assigned = reassigned
        if np.allclose(list(centroids.values()), list(prev_centroids.values())):
            break
    return assigned, centroids
