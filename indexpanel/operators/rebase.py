"""Rebase each series so that it averages 100 over a base period, usually a year.

The base period is a row predicate, so it can also be a single quarter. An incomplete base period is accepted, and one
with only null values makes the whole series null. ``on_missing`` controls the other two edge cases:

=========  =====================  ==================
policy     no row in the base     base mean is zero
=========  =====================  ==================
``keep``   series is unchanged    series is unchanged
``null``   series becomes null    series becomes null
``drop``   series is dropped      series becomes null
``error``  the job fails          series becomes null
=========  =====================  ==================
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    exists,
    lit,
    raise_error,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from indexpanel.functions.columns import ColumnOrName, as_column
from indexpanel.functions.numbers import rebase_index, mean_where
from indexpanel.operators.joins import adaptive_join
from indexpanel.operators.series import Keys, has_row, value_at, series_window

OnMissing = Literal["keep", "null", "drop", "error"]


def aggregate_base(
    in_base: Column | None = None, value_col: str = "value", keys: Keys | None = None
) -> Column:
    """Aggregate the base period into a struct containing its ``mean``, or null if it has no rows.

    If ``keys`` is given, return a window expression over each series instead of an aggregate.
    """
    in_base = lit(True) if in_base is None else in_base
    has_base = F.max(in_base)
    mean = mean_where(in_base, value_col)
    if keys is not None:
        has_base = has_base.over(series_window(keys))
        mean = mean.over(series_window(keys))
    return when(has_base, struct(mean.alias("mean")))


def base_from_array(base_periods: Column) -> Column:
    """Like :func:`aggregate_base`, for a series stored as an array, given an array of its base periods."""
    non_null_values = array_compact(transform(base_periods, value_at))
    mean = try_divide(
        aggregate(non_null_values, lit(0.0), lambda acc, x: acc + x),
        size(non_null_values),
    )
    return when(exists(base_periods, has_row), struct(mean.alias("mean")))


def rebased(
    value: ColumnOrName, base: ColumnOrName, on_missing: OnMissing = "keep"
) -> Column:
    """Scale ``value`` by a base struct from :func:`aggregate_base`."""
    if on_missing not in get_args(OnMissing):
        raise ValueError(
            f"on_missing must be one of {get_args(OnMissing)}, not {on_missing!r}"
        )
    value, base = as_column(value), as_column(base)
    index = rebase_index(value, base["mean"])
    if on_missing == "keep":
        return when(base.isNull() | (base["mean"] == 0), value).otherwise(index)
    if on_missing == "error":
        return when(
            base.isNull(), raise_error("A series has no row in the base period")
        ).otherwise(index)
    return index


def rebase(
    series: DataFrame,
    keys: Keys,
    in_base: Column,
    *,
    values: Sequence[str] = ("value",),
    on_missing: OnMissing = "keep",
) -> DataFrame:
    """Rebase each of the ``values`` columns to its own base mean, using a window over each series."""
    base_cols = {value_col: f"_base_{i}" for i, value_col in enumerate(values)}
    with_bases = series.withColumns(
        {
            base_col: aggregate_base(in_base, value_col, keys)
            for value_col, base_col in base_cols.items()
        }
    )
    return _apply_bases(with_bases, base_cols, on_missing)


def rebase_rows(
    rows: DataFrame, keys: Keys, in_base: Column, *, on_missing: OnMissing = "keep"
) -> DataFrame:
    """Rebase ``value`` without deduplicating. Every duplicate row counts towards the base mean.

    A series with duplicates is unbounded in size, so its base is aggregated and joined back instead of windowed.
    """
    bases_df = rows.filter(in_base).groupBy(*keys).agg(aggregate_base().alias("_base"))
    return _apply_bases(
        adaptive_join(rows, bases_df, keys, "left"), {"value": "_base"}, on_missing
    ).select(*rows.columns)


def find_series_without_base(rows: DataFrame, keys: Keys, in_base: Column) -> DataFrame:
    """The keys of the series that have no row in the base."""
    return (
        rows.groupBy(*keys)
        .agg(F.max(in_base).alias("found"))
        .filter(~col("found"))
        .drop("found")
    )


def _apply_bases(
    rows: DataFrame, base_cols: dict[str, str], on_missing: OnMissing
) -> DataFrame:
    if on_missing == "drop":
        rows = rows.dropna(subset=list(base_cols.values()))
    rebased_cols = {
        value_col: rebased(value_col, base_col, on_missing)
        for value_col, base_col in base_cols.items()
    }
    return rows.withColumns(rebased_cols).drop(*base_cols.values())
