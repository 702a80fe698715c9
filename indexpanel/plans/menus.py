"""Dashboard filter options: the members of each dimension, their sort order, and the period range of each series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    when,
)

from indexpanel.functions.periods import quarter_label
from indexpanel.model import ANNUAL_SERIES_KEYS, SERIES_KEYS
from indexpanel.operators.ranking import with_global_row_number
from indexpanel.runtime import materialise
from indexpanel.sources.tables import (
    read_annual_rows,
    read_quarterly_rows,
    quarterly_series,
)

# Aggregates pinned to the top of the country list.
PINNED_COUNTRIES = ("Euro Area", "European Union", "UK", "US")


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct periods, countries, industries and variables of both panels, with row and member counts."""
    quarterly_df = _count_members(
        read_quarterly_rows(spark, data_dir), SERIES_KEYS, {"quarter": quarter_label()}
    )
    annual_df = _count_members(
        read_annual_rows(spark, data_dir),
        ANNUAL_SERIES_KEYS,
        {"year": col("period").cast("string")},
    )
    members_df = materialise(
        quarterly_df.withColumn("panel", lit("quarterly"))
        .union(annual_df.withColumn("panel", lit("annual")))
        .groupBy("panel", "dimension", "member")
        .agg(F.sum("count").alias("row_count"))
    )
    member_counts_df = members_df.groupBy("panel", "dimension").agg(
        count("*").alias("member_count")
    )
    return members_df.join(broadcast(member_counts_df), ["panel", "dimension"])


def _count_members(
    panel: DataFrame, keys: Sequence[str], period_label: Mapping[str, Column]
) -> DataFrame:
    """Pre-aggregate row counts by series and by period, so that only the counts are unpivoted by dimension."""
    series_counts_df = (
        panel.groupBy(*keys).count().unpivot("count", list(keys), "dimension", "member")
    )
    period_counts_df = panel.groupBy("period").count().withColumns(period_label)
    return series_counts_df.union(
        period_counts_df.unpivot("count", list(period_label), "dimension", "member")
    )


def sort_pinned(
    spark: SparkSession, data_dir: str, *, pinned: Sequence[str] = PINNED_COUNTRIES
) -> DataFrame:
    """Assign each country a menu position: pinned countries first, with each group sorted in code-point order."""
    countries_df = read_quarterly_rows(spark, data_dir).select("country").distinct()
    flagged_df = countries_df.withColumn("pinned", col("country").isin(list(pinned)))
    return with_global_row_number(flagged_df, [desc("pinned"), "country"])


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' first and last non-null quarter, and how many quarters it lags the panel's latest quarter."""
    max_period = read_quarterly_rows(spark, data_dir).agg(F.max("period")).scalar()
    observed_period = when(col("value").isNotNull(), col("period"))
    return (
        quarterly_series(spark, data_dir)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min(observed_period).alias("first"),
            F.max(observed_period).alias("last"),
            min_by("value", observed_period).alias("start_value"),
            max_by("value", observed_period).alias("end_value"),
        )
        .select(
            *SERIES_KEYS,
            quarter_label("first").alias("first_quarter"),
            quarter_label("last").alias("last_quarter"),
            "start_value",
            "end_value",
            (max_period - col("last")).alias("quarters_behind"),
        )
    )


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which panels contain each country (quarterly, annual or both), and its series count in each."""
    quarterly_df = (
        read_quarterly_rows(spark, data_dir)
        .select(*SERIES_KEYS)
        .distinct()
        .withColumn("by_quarter", lit(True))
    )
    annual_df = (
        read_annual_rows(spark, data_dir)
        .select(*ANNUAL_SERIES_KEYS)
        .distinct()
        .withColumn("by_quarter", lit(False))
    )
    quarterly_count = count_if("by_quarter")
    annual_count = count_if(~col("by_quarter"))
    found_in = (
        when(annual_count == 0, "quarterly")
        .when(quarterly_count == 0, "annual")
        .otherwise("both")
    )
    return (
        quarterly_df.unionByName(annual_df, allowMissingColumns=True)
        .groupBy("country")
        .agg(
            found_in.alias("found_in"),
            quarterly_count.alias("quarterly_series"),
            annual_count.alias("annual_series"),
        )
    )
