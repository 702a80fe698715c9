"""Exact row numbering for groups that are too large for a single task.

``row_number`` over a ranking of all countries would sort every row in a single task. Instead, rows are sorted across
the cluster and numbered within each partition, and only the partition sizes are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lead,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from indexpanel.functions.columns import ColumnOrName, collection_literal
from indexpanel.operators.joins import adaptive_join
from indexpanel.operators.series import Keys
from indexpanel.runtime import materialise

# Number of low bits in which monotonically_increasing_id stores the row number within a partition.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort ``df`` and add a 1-based ``position``. ``order_by`` must not produce ties."""
    sorted_df = materialise(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
    )
    position = get(collection_literal(offsets, "array<bigint>"), partition_id) + col(
        "_id"
    ) % (1 << _ROW_BITS)
    return sorted_df.withColumn("position", position).drop("_id")


def rank_within_group(
    df: DataFrame, group_keys: Keys, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based ``position`` within each group, and ``group_size``. ``order_by`` must not produce ties."""
    numbered_df = with_global_row_number(df, [*group_keys, *order_by])
    group_stats = numbered_df.groupBy(*group_keys).agg(
        F.min("position").alias("_first"), count("*").alias("group_size")
    )
    return (
        adaptive_join(numbered_df, group_stats, group_keys)
        .withColumn("position", col("position") - col("_first") + 1)
        .drop("_first")
    )


def with_adjacent_value(
    df: DataFrame,
    group_keys: Keys,
    order_by: str,
    column: str,
    offset: int,
    *,
    fits_task: bool,
) -> DataFrame:
    """Add each row's ``position`` in its group, and ``adjacent``, the value of ``column`` ``offset`` rows ahead.

    Uses a window if every group is known to fit in one task. Otherwise, ranks the rows and self-joins on position.
    """
    if fits_task:
        window = Window.partitionBy(*group_keys).orderBy(order_by)
        return df.withColumns(
            {
                "position": row_number().over(window),
                "adjacent": lead(column, offset).over(window),
            }
        )
    ranked_df = rank_within_group(df, group_keys, [order_by]).drop("group_size")
    shifted_df = ranked_df.select(
        *group_keys,
        (col("position") - offset).alias("position"),
        col(column).alias("adjacent"),
    )
    return ranked_df.join(shifted_df.hint("merge"), [*group_keys, "position"], "left")
