"""Nearest-neighbour search and clustering of countries by growth in output per hour.

A country's growth path is the vector of its quarterly growth rates over ``span``, each clipped to +/-5%. A country
needs a positive value in every quarter of the span and in the preceding quarter to be included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indexpanel.functions.periods import QuarterRange, ordinal
from indexpanel.model import OUTPUT_PER_HOUR
from indexpanel.operators.clustering import cluster
from indexpanel.operators.growth import build_growth_paths
from indexpanel.operators.neighbours import find_nearest_neighbours
from indexpanel.sources.tables import read_total_economy_rows

PATH_SPAN = ("2010 Q1", "2019 Q4")
_PATH_LIMIT = 5.0


def similar_countries(
    spark: SparkSession,
    data_dir: str,
    *,
    peers: int = 5,
    span: QuarterRange = PATH_SPAN,
    breadth: int = 30,
) -> DataFrame:
    """Find each country's nearest neighbours by growth path, for use as comparison countries.

    The search is approximate: it tracks ``breadth`` candidates per country and may miss some true nearest neighbours.
    Increasing ``breadth`` improves recall.
    """
    return find_nearest_neighbours(
        _load_growth_paths(spark, data_dir, span), "country", peers, breadth=breadth
    )


def cluster_growth_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 6,
    span: QuarterRange = PATH_SPAN,
) -> DataFrame:
    """Cluster countries by growth path with k-means. ``distance`` to the centroid shows how typical each country is."""
    return cluster(_load_growth_paths(spark, data_dir, span), clusters).select(
        "country", "cluster", "distance"
    )


def _load_growth_paths(
    spark: SparkSession, data_dir: str, span: QuarterRange
) -> DataFrame:
    first_period, last_period = map(ordinal, span)
    return build_growth_paths(
        read_total_economy_rows(spark, data_dir, OUTPUT_PER_HOUR),
        ["country"],
        first_period,
        last_period,
        limit=_PATH_LIMIT,
    )
