"""Per-series trend estimation, structural break detection, and country and quarter fixed effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from indexpanel.functions.numbers import clip
from indexpanel.functions.periods import QuarterRange, ordinal, quarter, quarter_label
from indexpanel.model import OUTPUT_PER_HOUR, REPORT_QUARTER, SERIES_KEYS, TREND_SPAN
from indexpanel.operators.breaks import segment_means
from indexpanel.operators.growth import growth_rates
from indexpanel.operators.regression import fit_two_way_effects
from indexpanel.operators.trends import (
    fit_autocorrelated_line,
    hodrick_prescott,
    least_squares_line,
)
from indexpanel.sources.tables import (
    read_country_totals,
    read_quarterly_rows,
    quarterly_series,
)


def linear_trend(
    spark: SparkSession, data_dir: str, *, span: QuarterRange = TREND_SPAN
) -> DataFrame:
    """Fit a least-squares line to each series over ``span`` and extrapolate it to the latest observed quarter.

    Time is measured in quarters from the start of the span. Series with fewer than two values in the span are dropped.
    """
    start_period, end_period = map(ordinal, span)
    return (
        quarterly_series(
            spark, data_dir, col("period") >= start_period, col("value").isNotNull()
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            *least_squares_line(start_period, end_period),
            quarter_label(F.max("period")).alias("latest_quarter"),
            max_by("value", "period").alias("latest_value"),
            (F.max("period") - start_period).alias("time"),
        )
        .filter(col("points") >= 2)
        .withColumn("trend_value", col("intercept") + col("slope") * col("time"))
        .drop("time")
    )


def autocorrelated_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    span: QuarterRange = TREND_SPAN,
    horizon: str = REPORT_QUARTER,
) -> DataFrame:
    """Fit a linear trend with autocorrelated errors to each series and extrapolate it to ``horizon``.

    Uses iterated Cochrane-Orcutt estimation. A series must be positive in every quarter of ``span``.
    """
    start_period, end_period = map(ordinal, span)
    year, quarter_index = divmod(ordinal(horizon), 4)
    fits_df = fit_autocorrelated_line(
        read_quarterly_rows(spark, data_dir), SERIES_KEYS, start_period, end_period
    )
    forecast = col("intercept") + col("slope") * (ordinal(horizon) - start_period)
    return fits_df.withColumn(f"trend_{year}q{quarter_index + 1}", forecast)


def smooth_trend(
    spark: SparkSession, data_dir: str, *, smoothing: float = 1600
) -> DataFrame:
    """Extract the trend component of each series with the Hodrick-Prescott filter, allowing for missing quarters."""
    smoothed_df = hodrick_prescott(
        read_quarterly_rows(spark, data_dir), SERIES_KEYS, smoothing
    )
    return smoothed_df.select(*SERIES_KEYS, quarter(), "value", "trend")


def find_growth_breaks(
    spark: SparkSession,
    data_dir: str,
    *,
    shortest: int = 12,
    limit: float = 5,
    penalty: float = 2,
) -> DataFrame:
    """Detect structural breaks in each series' mean growth rate and return one row per segment.

    Growth is computed between positive values in consecutive quarters and clipped to +/- ``limit`` per cent so that a
    single outlier does not cause a break. Each segment has at least ``shortest`` growth observations, and a larger
    ``penalty`` gives fewer breaks.
    """
    growth_df = growth_rates(
        quarterly_series(spark, data_dir).filter(col("value") > 0), SERIES_KEYS
    )
    clipped_df = growth_df.withColumn("growth_pct", clip("growth_pct", limit))
    return segment_means(
        clipped_df, SERIES_KEYS, "growth_pct", shortest, penalty
    ).select(
        *SERIES_KEYS,
        "segment_no",
        quarter_label("first").alias("from_quarter"),
        quarter_label("last").alias("to_quarter"),
        "points",
        col("mean").alias("mean_growth_pct"),
    )


def country_quarter_effects(
    spark: SparkSession, data_dir: str, *, limit: float = 25
) -> DataFrame:
    """Decompose growth in output per hour into country and quarter fixed effects.

    Simple averages would be biased because the panel is unbalanced. Growth beyond +/- ``limit`` per cent is treated
    as a data error and excluded. ``kind`` indicates whether ``member`` is a country or a quarter.
    """
    growth_df = growth_rates(
        read_country_totals(spark, data_dir, OUTPUT_PER_HOUR), ["country"]
    ).filter(F.abs("growth_pct") <= limit)
    country_effects_df, quarter_effects_df = fit_two_way_effects(
        growth_df, ["country"], "growth_pct"
    )
    return (
        country_effects_df.select(lit("country"), "country", "effect", "observations")
        .union(
            quarter_effects_df.select(
                lit("quarter"), quarter_label(), "effect", "observations"
            )
        )
        .toDF("kind", "member", "effect", "observations")
    )
