"""Distribute each ``host`` group's pairwise comparisons: its sets are hashed into *tiles*, and a tile pair is a *block*."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from indexpanel.operators.joins import with_group_summary
from indexpanel.runtime import get_shuffle_partitions

BLOCK_KEYS = ["host", "low", "high"]
LINKS_SCHEMA = "node bigint, label bigint, links bigint"


def assign_tiles(
    host_sets: DataFrame, tile_count_agg: Callable[[Column], Column]
) -> DataFrame:
    """Hash each host's sets into ``tiles`` tiles, so that every candidate pair has a set in the first ``front`` tiles.

    A candidate pair includes a ``resident`` set and a non-core set, so the smaller of those two categories goes in the
    front tiles. ``tile_count_agg`` takes a predicate and returns an aggregate expression for the number of tiles needed
    by a host's matching sets.
    """
    is_resident = col("resident")
    is_non_core = ~col("in_core")
    with_tile_counts = with_group_summary(
        host_sets,
        ["host"],
        tile_count_agg(lit(True)).cast("int").alias("tiles"),
        least(tile_count_agg(is_resident), tile_count_agg(is_non_core))
        .cast("int")
        .alias("front"),
        (tile_count_agg(is_resident) <= tile_count_agg(is_non_core)).alias(
            "residents_lead"
        ),
    )
    is_front = when(col("residents_lead"), is_resident).otherwise(is_non_core)
    tile = pmod(xxhash64("node"), when(is_front, col("front")).otherwise(col("tiles")))
    return with_tile_counts.filter(col("front") > 0).withColumn(
        "tile", tile.cast("int")
    )


def in_blocks(tiles: DataFrame, *columns: str) -> DataFrame:
    """Partition each host's blocks round-robin. Blocks are large, so hash partitioning would cause skew."""
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    low = col("low").cast("bigint")
    block_index = shiftright(low * (2 * col("tiles") - low - 1), 1) + col("high")
    partition_id = (
        (pmod(xxhash64("host"), lit(num_partitions)) + block_index) % num_partitions
    ).cast("int")
    num_paired_tiles = when(col("tile") < col("front"), col("tiles")).otherwise(
        col("front")
    )
    blocks = (
        tiles.withColumn("partner", explode(sequence(lit(0), num_paired_tiles - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .select(
            *BLOCK_KEYS,
            "node",
            "tile",
            "resident",
            "copies",
            *columns,
            partition_id.alias("task"),
        )
    )
    return blocks.repartitionById(num_partitions, "task").sortWithinPartitions(
        *BLOCK_KEYS, "node"
    )
