"""Data quality checks for the stored panels and the dashboard selections that query them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    log10,
    rint,
    struct,
    try_divide,
    when,
)

from indexpanel.functions.labels import normalise_label
from indexpanel.functions.periods import in_years, quarter
from indexpanel.model import PANEL_BASE_YEAR, SERIES_KEYS
from indexpanel.operators.growth import growth_rates, find_mad_outliers
from indexpanel.operators.joins import with_group_summary
from indexpanel.operators.selections import diagnose_requests
from indexpanel.operators.series import lag_by_period
from indexpanel.plans.dashboard import build_all_requests
from indexpanel.sources.tables import (
    read_annual_rows,
    load,
    read_quarterly_rows,
    quarterly_series,
)


def validate_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    base_year: int = PANEL_BASE_YEAR,
    tolerance: float = 0.5,
) -> DataFrame:
    """Check each stored series for nulls, duplicate and conflicting quarters, gaps and an incorrect index base.

    ``base_status`` is ``ok`` if the base-year mean is within ``tolerance`` of 100, ``none`` if the base year has no
    values, and ``off`` otherwise.
    """
    quarter_stats_df = (
        read_quarterly_rows(spark, data_dir)
        .groupBy(*SERIES_KEYS, "period")
        .agg(
            count("*").alias("rows"),
            count("value").alias("values"),
            F.sum("value").alias("sum"),
            (F.min("value") != F.max("value")).alias("conflicts"),
        )
    )
    base_mean = try_divide(
        *[F.sum(when(in_years(base_year), col(name))) for name in ("sum", "values")]
    )
    base_status = (
        when(base_mean.isNull(), "none")
        .when(F.abs(base_mean - 100) <= tolerance, "ok")
        .otherwise("off")
    )
    return quarter_stats_df.groupBy(*SERIES_KEYS).agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("values")).alias("null_rows"),
        count_if(col("rows") > 1).alias("repeated_quarters"),
        count_if("conflicts").alias("conflicting_quarters"),
        (F.max("period") - F.min("period") + 1 - count("*")).alias("missing_quarters"),
        base_status.alias("base_status"),
    )


def growth_outliers(
    spark: SparkSession, data_dir: str, *, spreads: float = 10
) -> DataFrame:
    """Find outliers in each series' quarterly growth, such as those caused by a misplaced decimal point.

    ``spread`` is the median absolute deviation (MAD) of the series' growth.
    """
    outliers_df = find_mad_outliers(
        growth_rates(quarterly_series(spark, data_dir), SERIES_KEYS),
        SERIES_KEYS,
        spreads=spreads,
    )
    return outliers_df.select(
        *SERIES_KEYS, quarter(), "growth_pct", "median_growth", "spread"
    )


def find_decimal_slips(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.25
) -> DataFrame:
    """Find values with a misplaced decimal point and suggest a ``corrected_value``.

    A value is flagged if shifting its decimal point by ``places`` brings it within the relative ``tolerance`` of both
    the previous and the next quarter. Persistent level shifts are therefore not flagged.
    """
    value = col("value")
    prev_value = col("before")
    next_value = col("after")
    places = rint(log10(value) - (log10(prev_value) + log10(next_value)) / 2).cast(
        "int"
    )
    relative_errors = [
        F.abs(try_divide("corrected_value", neighbour) - 1)
        for neighbour in (prev_value, next_value)
    ]
    return (
        quarterly_series(spark, data_dir)
        .withColumns(
            {
                "before": lag_by_period(value, SERIES_KEYS, 1),
                "after": lag_by_period(value, SERIES_KEYS, -1),
            }
        )
        .withColumn("places", places)
        .withColumn("corrected_value", value / F.pow(10, "places"))
        .filter((col("places") != 0) & (greatest(*relative_errors) <= tolerance))
        .select(*SERIES_KEYS, quarter(), "value", "corrected_value", "places")
    )


def find_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country names that differ only in case or leading and trailing spaces, which splits a country's series.

    ``preferred`` is the spelling with the most rows across both panels; ties resolve to the first in sort order.
    """
    spelling_counts_df = (
        read_quarterly_rows(spark, data_dir)
        .select("country")
        .union(read_annual_rows(spark, data_dir).select("country"))
        .groupBy("country")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", normalise_label("country"))
    )
    preferred = F.min(struct(-col("row_count"), "country")).country.alias("preferred")
    return (
        with_group_summary(
            spelling_counts_df, ["folded"], preferred, count("*").alias("variants")
        )
        .filter(col("variants") > 1)
        .select("country", "row_count", "preferred")
    )


def validate_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose why a selected series is missing from its chart or is not rebased to the requested year.

    Returns one row per affected selection (quarterly or annual) and series, with the first ``problem`` that applies:

    ``unknown_series``       not in the panel; annual selections specify only a country, so ``variable`` is null
    ``empty_range``          no values in the selected range
    ``no_matching_quarter``  no values in that range for the quarter of the year shown in the YoY view
    ``null_base``            all base-year values are null
    ``no_predecessor``       no value has a non-zero prior value to compute growth from
    ``not_rebased``          the base year has no rows or a zero mean, so the series is plotted on its stored base
    """
    return diagnose_requests(
        build_all_requests(load(spark, data_dir, "selections"), data_dir, how="left")
    )
