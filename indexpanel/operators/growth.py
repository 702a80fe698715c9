"""Percentage growth rates, computed independently per series and regardless of input row order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    last,
    max_by,
    median,
    min_by,
    transform,
    when,
    zip_with,
)

from indexpanel.functions.columns import case_when
from indexpanel.functions.numbers import clip, percent_change, round_half_even
from indexpanel.functions.periods import QuarterRange, in_quarter_range
from indexpanel.operators.series import (
    Keys,
    filter_complete_spans,
    lag_by_period,
    ordered_series_window,
)

# Number of decimal places in published growth rates.
PUBLISHED_DECIMALS = 2


def _round_growth(growth: Column, decimals: int | None) -> Column:
    return growth if decimals is None else round_half_even(growth, decimals)


def with_growth(
    series: DataFrame, keys: Keys, *, periods: int = 1, decimals: int | None = None
) -> DataFrame:
    """Add ``growth_pct`` relative to the value exactly ``periods`` earlier: 1 for quarter on quarter, 4 for year on year.

    Growth is null if either value is null or missing, or if the earlier value is zero.
    """
    growth = percent_change("value", lag_by_period("value", keys, periods))
    return series.withColumn("growth_pct", _round_growth(growth, decimals))


def growth_rates(
    series: DataFrame, keys: Keys, *, periods: int = 1, decimals: int | None = None
) -> DataFrame:
    """Like :func:`with_growth`, but drop rows where growth is null."""
    return with_growth(series, keys, periods=periods, decimals=decimals).filter(
        col("growth_pct").isNotNull()
    )


def with_forward_filled_growth(
    series: DataFrame, keys: Keys, *, decimals: int | None = None
) -> DataFrame:
    """Add the forward-filled ``filled_value`` and its ``growth_pct`` since the previous non-null value, however old."""
    prev_value = last("value", ignorenulls=True).over(
        ordered_series_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    )
    filled = coalesce("value", "_known")
    return (
        series.withColumn("_known", prev_value)
        .withColumns(
            {
                "filled_value": filled,
                "growth_pct": _round_growth(percent_change(filled, "_known"), decimals),
            }
        )
        .drop("_known")
    )


def rolling_mean(keys: Keys, periods: int) -> Column:
    """Return the mean over the last ``periods`` calendar periods, or null if any of them has no value."""
    window = ordered_series_window(keys).rangeBetween(1 - periods, 0)
    return when(count("value").over(window) == periods, avg("value").over(window))


def filter_to_eras(series: DataFrame, eras: Mapping[object, QuarterRange]) -> DataFrame:
    """Keep rows that fall in one of the named, non-overlapping quarter ranges, and add its name as ``era``."""
    era = case_when(
        (in_quarter_range(quarter_range), name) for name, quarter_range in eras.items()
    )
    return series.withColumn("era", era).filter(col("era").isNotNull())


def compound_annual_growth(
    series: DataFrame, keys: Keys, *, periods_per_year: int = 4
) -> DataFrame:
    """Compute the compound annual growth rate (CAGR) between each series' first and last positive values."""
    endpoints = (
        series.filter(col("value") > 0)
        .groupBy(*keys)
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            (max_by("value", "period") / min_by("value", "period")).alias("ratio"),
        )
        .filter(col("last_period") > col("first_period"))
    )
    annual_ratio = F.pow(
        "ratio", periods_per_year / (col("last_period") - col("first_period"))
    )
    return endpoints.withColumn("annual_growth_pct", (annual_ratio - 1) * 100).drop(
        "ratio"
    )


def find_mad_outliers(growth: DataFrame, keys: Keys, *, spreads: float) -> DataFrame:
    """Return rows whose growth is more than ``spreads`` median absolute deviations (MAD) from the series median.

    MAD is used because a single misplaced decimal point would inflate the standard deviation enough to mask the outlier.
    """
    abs_deviation = F.abs(col("growth_pct") - col("median_growth"))
    return (
        growth.withColumn(
            "median_growth", median("growth_pct").over(Window.partitionBy(*keys))
        )
        .withColumn("spread", median(abs_deviation).over(Window.partitionBy(*keys)))
        .filter((col("spread") > 0) & (abs_deviation > col("spread") * spreads))
    )


def build_growth_paths(
    rows: DataFrame, keys: Keys, first_period: int, last_period: int, *, limit: float
) -> DataFrame:
    """Return each complete series' growth rates from ``first_period`` to ``last_period`` as the array ``path``.

    Rates are clipped to +/- ``limit`` so that a single data error cannot dominate the distance between two paths.
    """
    num_periods = last_period - first_period + 1
    changes = zip_with(
        F.slice("levels", 2, num_periods),
        F.slice("levels", 1, num_periods),
        percent_change,
    )
    path = transform(changes, lambda change: clip(change, limit))
    return filter_complete_spans(rows, keys, first_period - 1, last_period).select(
        *keys, path.alias("path")
    )
