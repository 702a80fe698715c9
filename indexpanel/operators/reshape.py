"""Reshape a panel: pivot, unpivot, densify and fill gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from indexpanel.functions.columns import ColumnOrName, as_column
from indexpanel.functions.numbers import mean_where
from indexpanel.functions.periods import year_of
from indexpanel.operators.joins import aggregate_by_series, adaptive_join, join_summary
from indexpanel.operators.series import (
    Keys,
    collect_series_arrays,
    average_duplicates,
    has_row,
    collect_series_maps,
    ordered_series_window,
    value_at,
)


def to_long(wide_df: DataFrame, columns: Sequence[str], name_col: str) -> DataFrame:
    """Unpivot ``columns`` into rows of ``name_col`` and ``value``, including nulls.

    Unlike ``unpivot``, this preserves the partitioning, so a subsequent window needs no extra shuffle.
    """
    cells = array(
        *[
            struct(lit(column).alias(name_col), col(column).alias("value"))
            for column in columns
        ]
    )
    return wide_df.select(
        *[column for column in wide_df.columns if column not in columns], inline(cells)
    )


def to_wide_mean(
    df: DataFrame,
    index: Keys,
    pivot_col: ColumnOrName,
    members: Mapping[str, object],
    *,
    series: Keys = (),
) -> DataFrame:
    """Pivot to one row per ``index``. ``members`` maps each output column name to a value of ``pivot_col``.

    Duplicates are averaged. ``has_<name>`` distinguishes a null value from a missing row. For a stored panel,
    ``series`` is the subset of ``index`` to partition by if the panel is large.
    """
    pivot_col = as_column(pivot_col)
    means = [
        mean_where(pivot_col == member).alias(name) for name, member in members.items()
    ]
    presence_flags = [
        F.max(pivot_col == member).alias(f"has_{name}")
        for name, member in members.items()
    ]
    return aggregate_by_series(
        df.filter(pivot_col.isin(*members.values())),
        series,
        index,
        *means,
        *presence_flags,
    )


def align_members(
    df: DataFrame,
    index: Keys,
    pivot_col: ColumnOrName,
    members: Mapping[str, object],
    *,
    series: Keys = (),
) -> DataFrame:
    """Like :func:`to_wide_mean`, but keep only keys present for every member: an inner join in a single shuffle."""
    flag_cols = [f"has_{name}" for name in members]
    return (
        to_wide_mean(df, index, pivot_col, members, series=series)
        .filter(array_min(array(*flag_cols)))
        .drop(*flag_cols)
    )


def to_wide(
    df: DataFrame, index: Keys, pivot_col: ColumnOrName, members: Mapping[str, object]
) -> DataFrame:
    """Like :func:`to_wide_mean`, without averaging: a cell with duplicates is null and counted in ``repeated_cells``."""
    pivot_col = as_column(pivot_col)
    cells, duplicate_count = [], lit(0)
    for name, member in members.items():
        row_count = count_if(pivot_col == member)
        cells.append(
            when(row_count == 1, F.max(when(pivot_col == member, col("value")))).alias(
                name
            )
        )
        duplicate_count += (row_count > 1).cast("int")
    return df.groupBy(*index).agg(*cells, duplicate_count.alias("repeated_cells"))


def find_duplicate_rows(df: DataFrame, keys: Keys) -> DataFrame:
    """Return all rows whose key occurs more than once."""
    duplicate_keys = df.groupBy(*keys).count().filter(col("count") > 1)
    return adaptive_join(df, duplicate_keys, keys, "left_semi").select(*df.columns)


def densify(df: DataFrame, keys: Keys) -> DataFrame:
    """Expand every series to all periods found in any series. ``observed`` flags the rows present in the input."""
    period = col("period")
    # Years have four digits, which bounds the size of this array.
    calendar = (
        df.select(period).distinct().agg(sort_array(collect_list(period))).scalar()
    )
    return (
        collect_series_arrays(df, keys)
        .withColumn("calendar", calendar)
        .withColumn("period", explode("calendar"))
        .select(
            *keys,
            period,
            value_at(period).alias("value"),
            has_row(period).alias("observed"),
        )
    )


def join_to_spine(
    df: DataFrame, keys: Keys, spine_df: DataFrame, spine_keys: Keys
) -> DataFrame:
    """Align each series to the periods of the spine that matches on ``spine_keys``, and add ``spine_value``.

    The join runs on one row per series, so a spine shared by millions of series is shuffled as a single row.
    """
    spines = collect_series_maps(average_duplicates(spine_df, spine_keys), spine_keys)
    return (
        join_summary(collect_series_arrays(df, keys), spines, spine_keys)
        .select("*", explode("points").alias("period", "spine_value"))
        .select(*keys, "period", value_at(col("period")).alias("value"), "spine_value")
    )


def interpolate(series: DataFrame, keys: Keys) -> DataFrame:
    """Fill interior nulls and missing periods by linear interpolation."""
    non_null_df = series.filter(col("value").isNotNull()).select(
        *keys,
        "period",
        "value",
        coalesce(
            lead("period").over(ordered_series_window(keys)) - col("period"), lit(1)
        ).alias("gap"),
        (lead("value").over(ordered_series_window(keys)) - col("value")).alias("rise"),
    )
    step, value = col("step"), col("value")
    return non_null_df.withColumn(
        "step", explode(sequence(lit(0), col("gap") - 1))
    ).select(
        *keys,
        (col("period") + step).alias("period"),
        when(step == 0, value)
        .otherwise(value + col("rise") * step / col("gap"))
        .alias("value"),
        (step > 0).alias("interpolated"),
    )


def annualise(series: DataFrame, keys: Keys) -> DataFrame:
    """Aggregate quarterly series to annual means, keeping only complete years. ``period`` becomes the year."""
    return (
        series.groupBy(*keys, year_of().alias("period"))
        .agg(avg("value").alias("value"), count("value").alias("quarters"))
        .filter(col("quarters") == 4)
        .drop("quarters")
    )
