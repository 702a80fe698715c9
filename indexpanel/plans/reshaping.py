"""Jobs that pivot, densify, interpolate and annualise the quarterly panel for tables, charts and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from indexpanel.functions.periods import quarter, quarter_of_year, year_of
from indexpanel.model import SERIES_KEYS
from indexpanel.operators.growth import with_growth
from indexpanel.operators.reshape import (
    annualise,
    densify,
    interpolate,
    find_duplicate_rows,
    to_wide,
)
from indexpanel.sources.store import JobOutput
from indexpanel.sources.tables import read_quarterly_rows, quarterly_series


def quarters_to_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the panel to one row per series and year, with one column per quarter.

    Duplicates are never averaged or deduplicated: all rows of a duplicated quarter are quarantined, and its cell is
    set to null and counted in ``repeated_cells``.
    """
    panel_df = read_quarterly_rows(spark, data_dir)
    duplicates_df = find_duplicate_rows(panel_df, (*SERIES_KEYS, "period")).drop(
        "period"
    )
    JobOutput(spark, out_dir).quarantine(
        "panel_rows", duplicates_df.withColumn("reason", lit("repeated_key"))
    )
    pivot_columns = {f"q{quarter_num}": quarter_num for quarter_num in (1, 2, 3, 4)}
    return to_wide(
        panel_df.withColumn("year", year_of()),
        (*SERIES_KEYS, "year"),
        quarter_of_year(),
        pivot_columns,
    )


def densify_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every series to one row for each quarter present in the panel. Missing values are left null."""
    return densify(read_quarterly_rows(spark, data_dir), SERIES_KEYS).select(
        *SERIES_KEYS, quarter(), "value", "observed"
    )


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate interior nulls and missing quarters in each series, without extrapolating."""
    return interpolate(quarterly_series(spark, data_dir), SERIES_KEYS).select(
        *SERIES_KEYS, quarter(), "value", "interpolated"
    )


def annualise_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every series' annual mean and growth, to cover industries and measures missing from the annual panel.

    Only years with a value in all four quarters are included, since a partial-year mean would distort growth.
    """
    annual_df = with_growth(
        annualise(quarterly_series(spark, data_dir), SERIES_KEYS), SERIES_KEYS
    )
    return annual_df.withColumnRenamed("period", "year")
