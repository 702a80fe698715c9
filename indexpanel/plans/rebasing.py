"""Jobs that rebase the stored series to a given base year or quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from indexpanel.functions.periods import at_quarter, in_years, quarter, year_of
from indexpanel.model import (
    ANCHOR_QUARTER,
    ANNUAL_SERIES_KEYS,
    PRE_PANDEMIC_YEAR,
    SERIES_KEYS,
)
from indexpanel.operators.rebase import (
    OnMissing,
    rebase,
    rebase_rows,
    find_series_without_base,
)
from indexpanel.operators.series import collect_series_maps
from indexpanel.sources.store import JobOutput
from indexpanel.sources.tables import (
    read_annual_rows,
    read_quarterly_rows,
    quarterly_series,
)


def rebase_quarterly(
    spark: SparkSession,
    data_dir: str,
    *,
    base_year: int = PRE_PANDEMIC_YEAR,
    on_missing: OnMissing = "keep",
) -> DataFrame:
    """Rebase each row of the quarterly panel so that every series averages 100 in the base year.

    By default, a series with no rows in the base year or a zero base mean is left unchanged.
    """
    panel_df = read_quarterly_rows(spark, data_dir)
    return rebase_rows(
        panel_df, SERIES_KEYS, in_years(base_year), on_missing=on_missing
    ).drop("period")


def rebase_annual(
    spark: SparkSession,
    data_dir: str,
    *,
    base_year: int = 2015,
    on_missing: OnMissing = "keep",
) -> DataFrame:
    """Rebase each row of the annual panel so that every series equals 100 in the base year."""
    panel_df = read_annual_rows(spark, data_dir)
    return rebase_rows(
        panel_df, ANNUAL_SERIES_KEYS, col("year") == base_year, on_missing=on_missing
    ).drop("period")


def rebase_to_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    anchor: str = ANCHOR_QUARTER,
) -> DataFrame:
    """Rebase every series to the ``anchor`` quarter. Series with no row for it are quarantined and excluded."""
    missing_anchor_df = find_series_without_base(
        read_quarterly_rows(spark, data_dir), SERIES_KEYS, at_quarter(anchor)
    )
    JobOutput(spark, out_dir).quarantine(
        "series", missing_anchor_df.withColumn("reason", lit("missing_anchor"))
    )
    rebased_df = rebase(
        quarterly_series(spark, data_dir),
        SERIES_KEYS,
        at_quarter(anchor),
        on_missing="drop",
    )
    return rebased_df.select(*SERIES_KEYS, quarter(), "value")


def base_year_means(
    spark: SparkSession, data_dir: str, *, first_year: int = 1997, last_year: int = 2024
) -> DataFrame:
    """Precompute each series' base mean and rebasing outcome for every candidate base year.

    ``outcome`` is ``unchanged`` if the year has no rows or a zero mean, ``all_null`` if it has only null values, and
    ``rebased`` otherwise. Rows are not deduplicated.
    """
    stats_struct = struct(
        count("*").alias("rows"),
        count("value").alias("values"),
        avg("value").alias("mean"),
    )
    yearly_stats_df = (
        read_quarterly_rows(spark, data_dir)
        .groupBy(*SERIES_KEYS, year_of().alias("period"))
        .agg(stats_struct.alias("value"))
    )
    year_stats = col("year")
    base_mean = col("year.mean")
    outcome = (
        when(year_stats.isNull() | (base_mean == 0), "unchanged")
        .when(base_mean.isNull(), "all_null")
        .otherwise("rebased")
    )
    return (
        collect_series_maps(yearly_stats_df, SERIES_KEYS)
        .withColumn("base_year", explode(sequence(lit(first_year), lit(last_year))))
        .withColumn("year", try_element_at("points", "base_year"))
        .select(
            *SERIES_KEYS,
            "base_year",
            zeroifnull("year.rows").alias("row_count"),
            zeroifnull("year.values").alias("value_count"),
            base_mean.alias("base_mean"),
            outcome.alias("outcome"),
        )
    )
