"""Build series from stored rows, as one row per period or one array per series, and look up values by period."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    getbit,
    isnan,
    lit,
    map_from_entries,
    nanvl,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from indexpanel.functions.columns import ColumnOrName, with_pushdown_barrier
from indexpanel.runtime import estimate_partitions

Keys = Sequence[str]

_PERIODS_PER_BLOCK = 8


def _blocks(df: DataFrame, keys: Keys) -> DataFrame:
    """Average duplicates in blocks of periods: ``_start``, ``_means`` and ``_stored``, a bitmask of periods with rows.

    Duplicates are partially aggregated before the shuffle, so skewed series are safe. Key columns make up most of a
    row's size, and sharing them within a block makes this about twice as fast as grouping by individual periods.
    """
    means_sql = ", ".join(
        f"avg(if(_slot = {slot}, value, null))" for slot in range(_PERIODS_PER_BLOCK)
    )
    return (
        df.withColumn("_slot", pmod("period", lit(_PERIODS_PER_BLOCK)))
        .groupBy(*keys, (col("period") - col("_slot")).alias("_start"))
        .agg(
            expr(f"array({means_sql})").alias("_means"),
            expr("bit_or(shiftleft(1, _slot))").alias("_stored"),
        )
    )


def average_duplicates(df: DataFrame, keys: Keys) -> DataFrame:
    """Deduplicate to one row per series and period by averaging the non-null values.

    The result is partitioned by ``keys``, so windows over them need no further shuffle. Those windows sort the exploded
    rows, which are many times the size of the shuffled blocks, so large inputs get more partitions than Spark would use.
    """
    blocks_df = _blocks(df, keys)
    num_partitions = estimate_partitions(df)
    partitioned_df = (
        blocks_df.repartition(num_partitions, *keys)
        if num_partitions
        else blocks_df.repartition(*keys)
    )
    return (
        partitioned_df.select(
            *keys, "_start", "_stored", posexplode("_means").alias("_slot", "value")
        )
        .filter(getbit("_stored", "_slot") == 1)
        .select(*keys, (col("_start") + col("_slot")).alias("period"), "value")
    )


def series_window(keys: Keys) -> WindowSpec:
    return Window.partitionBy(*keys)


def ordered_series_window(keys: Keys) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("period")


def lag_by_period(value: ColumnOrName, keys: Keys, periods: int = 1) -> Column:
    """Return ``value`` from exactly ``periods`` periods earlier. Unlike ``lag``, it is null if that period is missing."""
    return F.first(value).over(
        ordered_series_window(keys).rangeBetween(-periods, -periods)
    )


def collect_series_maps(series: DataFrame, keys: Keys) -> DataFrame:
    """Return one row per series, with ``points`` mapping each period to its value, which may be of any type."""
    return series.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("period", "value"))).alias("points")
    )


def collect_series_arrays(df: DataFrame, keys: Keys) -> DataFrame:
    """Return one row per series, with a ``values`` array of consecutive periods from ``start``, for lookup by index.

    Duplicates are averaged. A period whose values are all null is stored as null, and a period with no row as NaN.
    """
    block_values = transform(
        "_means",
        lambda mean, slot: when(getbit("_stored", slot) == 1, mean).otherwise(math.nan),
    )
    blocks_by_start = map_from_entries(collect_list(struct("_start", block_values)))
    series = (
        _blocks(df, keys)
        .groupBy(*keys)
        .agg(
            F.min("_start").alias("start"),
            F.max("_start").alias("_last"),
            blocks_by_start.alias("_blocks"),
        )
    )
    block_starts = sequence("start", "_last", lit(_PERIODS_PER_BLOCK))
    empty_block = array_repeat(lit(math.nan), _PERIODS_PER_BLOCK)
    values = flatten(
        transform(
            block_starts,
            lambda start: coalesce(try_element_at("_blocks", start), empty_block),
        )
    )
    return series.select(*keys, "start", with_pushdown_barrier(values).alias("values"))


def value_at(period: Column) -> Column:
    """Look up ``period`` in a row from :func:`collect_series_arrays`, returning null if it has no value."""
    return nanvl(get("values", period - col("start")), lit(None))


def has_row(period: Column) -> Column:
    """Check whether a series from :func:`collect_series_arrays` had an input row for ``period``, even a null one."""
    index = period - col("start")
    return (index >= 0) & (index < size("values")) & ~isnan(get("values", index))


def filter_complete_spans(
    df: DataFrame, keys: Keys, first: int, last: int
) -> DataFrame:
    """Return the series that are positive in every period from ``first`` to ``last``, as a ``levels`` array."""
    positive_values = F.filter("values", lambda value: (value > 0) & ~isnan(value))
    return (
        collect_series_arrays(df.filter(col("period").between(first, last)), keys)
        .select(*keys, positive_values.alias("levels"))
        .filter(size("levels") == last - first + 1)
    )
