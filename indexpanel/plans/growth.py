"""Growth metrics for each series in the quarterly panel. Duplicate rows for a quarter are averaged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from indexpanel.functions.numbers import rebase_index
from indexpanel.functions.periods import (
    QuarterRange,
    ordinal,
    quarter,
    quarter_label,
    quarter_of_year,
)
from indexpanel.model import DOWNTURN_SPANS, SERIES_KEYS
from indexpanel.operators.growth import (
    PUBLISHED_DECIMALS,
    compound_annual_growth,
    growth_rates,
    filter_to_eras,
    rolling_mean,
    with_forward_filled_growth,
    with_growth,
)
from indexpanel.operators.series import lag_by_period, series_window
from indexpanel.sources.tables import quarterly_series

# Quarter ranges before, between and after the two downturns.
GROWTH_ERAS = (("1997 Q1", "2007 Q4"), ("2009 Q2", "2019 Q4"), ("2021 Q1", "2025 Q3"))


def growth_qoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-on-quarter growth to two decimals. Growth is null at the start of a series and after a gap."""
    growth_df = with_growth(
        quarterly_series(spark, data_dir), SERIES_KEYS, decimals=PUBLISHED_DECIMALS
    )
    return growth_df.select(*SERIES_KEYS, quarter(), "value", "growth_pct")


def growth_yoy(spark: SparkSession, data_dir: str, *, quarter_no: int = 3) -> DataFrame:
    """Compute year-on-year growth for quarter ``quarter_no`` of each year, to two decimals."""
    if quarter_no not in (1, 2, 3, 4):
        raise ValueError(f"quarter_no must be 1 to 4, not {quarter_no!r}")
    series_df = quarterly_series(spark, data_dir, quarter_of_year() == quarter_no)
    growth_df = with_growth(
        series_df, SERIES_KEYS, periods=4, decimals=PUBLISHED_DECIMALS
    )
    return growth_df.select(*SERIES_KEYS, quarter(), "value", "growth_pct")


def growth_across_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth on forward-filled values, across nulls and missing quarters: 100, null, 121 gives null, 0, 21."""
    growth_df = with_forward_filled_growth(
        quarterly_series(spark, data_dir), SERIES_KEYS, decimals=PUBLISHED_DECIMALS
    )
    return growth_df.select(
        *SERIES_KEYS, quarter(), "value", "filled_value", "growth_pct"
    )


def rolling_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean of four complete quarters, indexed to the mean a year earlier (102 is 2% growth)."""
    return (
        quarterly_series(spark, data_dir)
        .withColumn("rolling_mean", rolling_mean(SERIES_KEYS, 4))
        .filter(col("rolling_mean").isNotNull())
        .withColumn(
            "index_on_year",
            rebase_index("rolling_mean", lag_by_period("rolling_mean", SERIES_KEYS, 4)),
        )
        .select(*SERIES_KEYS, quarter(), "rolling_mean", "index_on_year")
    )


def era_growth_rates(
    spark: SparkSession, data_dir: str, *, eras: Sequence[QuarterRange] = GROWTH_ERAS
) -> DataFrame:
    """Compute the compound annual growth rate per series and era, to measure the slowdown. Eras are numbered from 1."""
    series_df = filter_to_eras(
        quarterly_series(spark, data_dir), dict(enumerate(eras, start=1))
    )
    return compound_annual_growth(series_df, (*SERIES_KEYS, "era")).select(
        *SERIES_KEYS,
        "era",
        quarter_label("first_period").alias("from_quarter"),
        quarter_label("last_period").alias("to_quarter"),
        "annual_growth_pct",
    )


def dip_recovery(
    spark: SparkSession, data_dir: str, *, dips: Sequence[QuarterRange] = DOWNTURN_SPANS
) -> DataFrame:
    """Find each series' trough in each downturn, and the quarter in which it recovered to its starting level.

    The trough is the minimum value after the downturn's first quarter, up to and including its last; ties resolve to
    the earliest quarter. Recovery can occur at any time from the trough onward, and is null if it never does.
    Non-positive values are ignored.
    """
    period = col("period")
    value = col("value")
    start = col("start")
    ranges = [
        struct(lit(ordinal(first)).alias("start"), lit(ordinal(last)).alias("end"))
        for first, last in dips
    ]
    window = series_window((*SERIES_KEYS, "start"))
    is_recovered = (period >= col("trough.period")) & (value >= col("level"))
    return (
        quarterly_series(
            spark, data_dir, period >= min(ordinal(first) for first, _ in dips)
        )
        .select("*", inline(array(*ranges)))
        .filter((value > 0) & (period >= start))
        .withColumns(
            {
                "level": F.max(when(period == start, value)).over(window),
                "trough": F.min(
                    when(period.between(start + 1, col("end")), struct(value, period))
                ).over(window),
            }
        )
        .dropna(subset=["level", "trough"])
        .groupBy(*SERIES_KEYS, "start")
        .agg(
            F.first("trough.period").alias("trough_period"),
            F.first(rebase_index("trough.value", "level")).alias("trough_index"),
            F.min(when(is_recovered, period)).alias("recovery"),
        )
        .select(
            *SERIES_KEYS,
            quarter_label("start").alias("dip_start"),
            quarter_label("trough_period").alias("trough_quarter"),
            "trough_index",
            quarter_label("recovery").alias("recovery_quarter"),
            (col("recovery") - start).alias("quarters_to_recover"),
        )
    )


def approx_growth_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.002
) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles of growth across all series, per variable and quarter.

    Exact percentiles would shuffle all of a quarter's series to a single task. These use mergeable sketches instead,
    with a relative rank error of at most ``rank_error``.
    """
    percentiles = percentile_approx(
        "growth_pct", [0.1, 0.5, 0.9], round(1 / rank_error)
    )
    return (
        growth_rates(quarterly_series(spark, data_dir), SERIES_KEYS)
        .groupBy("variable", "period")
        .agg(count("*").alias("series_count"), percentiles.alias("percentiles"))
        .select(
            "variable",
            quarter(),
            "series_count",
            *[
                col("percentiles")[i].alias(name)
                for i, name in enumerate(("p10", "p50", "p90"))
            ],
        )
    )
