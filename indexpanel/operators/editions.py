"""Operators for series that are republished in full. An edition is the rows of a series with one ``released_on`` date.

A series has at most one edition per day, so both the length and the number of editions are bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_min,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    first,
    flatten,
    get,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from indexpanel.operators.series import Keys, collect_series_maps


def join_previous_edition(editions: DataFrame, keys: Keys) -> DataFrame:
    """Pair each non-null value with the same period's ``previous_value``, from the edition dated ``previous_on``."""
    by_release = Window.partitionBy(*keys).orderBy("released_on")
    return (
        collect_series_maps(
            editions.filter(col("value").isNotNull()), (*keys, "released_on")
        )
        .withColumns(
            {
                "previous_on": lag("released_on").over(by_release),
                "previous": lag("points").over(by_release),
            }
        )
        .filter(col("previous_on").isNotNull())
        .select(
            *keys,
            "released_on",
            "previous_on",
            "previous",
            explode("points").alias("period", "value"),
        )
        .withColumn("previous_value", try_element_at("previous", "period"))
        .filter(col("previous_value").isNotNull())
        .drop("previous")
    )


def splice_editions(editions: DataFrame, keys: Keys) -> DataFrame:
    """Extend each series' latest edition backwards using older editions, newest first. Only positive values are used.

    Each older edition is rescaled to match the series at their earliest common period, and supplies the periods before
    the series' start. Each step depends on the previous one, so this is a fold. An edition is pruned if it starts no
    earlier than a newer one that overlaps the latest, since that newer edition is guaranteed to be linked.
    """
    newest_first = Window.partitionBy(*keys).orderBy(desc("released_on"))
    start = col("points")[0].period
    overlaps_latest = arrays_overlap(
        "points.period", first("points.period").over(newest_first)
    )
    min_linked_start = F.min(when(col("is_linked"), start)).over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    chains = (
        editions.filter(col("value") > 0)
        .groupBy(*keys, "released_on")
        .agg(
            sort_array(collect_list(struct("period", "value", "released_on"))).alias(
                "points"
            )
        )
        .withColumn("is_linked", overlaps_latest)
        .withColumn("is_useful", coalesce(start < min_linked_start, lit(True)))
        .filter("is_useful")
        .groupBy(*keys)
        .agg(
            sort_array(
                collect_list(struct("released_on", "points")), asc=False
            ).points.alias("chain")
        )
    )
    return chains.select(
        *keys, inline(aggregate("chain", col("chain")[0], _extend_backwards))
    )


def _extend_backwards(series: Column, edition: Column) -> Column:
    link_period = array_min(array_intersect(series.period, edition.period))

    def get_link_value(points: Column) -> Column:
        return get(
            points.value, array_position(points.period, link_period).cast("int") - 1
        )

    def rescale_earlier_points(factor: Column) -> Column:
        earlier_points = F.filter(
            edition, lambda point: point.period < series[0].period
        )
        return transform(
            earlier_points, lambda point: point.withField("value", point.value * factor)
        )

    # Holds one scale factor if the series and the edition overlap, and is empty otherwise.
    factors = array_compact(array(get_link_value(series) / get_link_value(edition)))
    return concat(flatten(transform(factors, rescale_earlier_points)), series)
