"""Comparisons across measures, industries, countries, and the quarterly and annual panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, try_divide

from indexpanel.functions.numbers import rebase_index, is_large_move
from indexpanel.functions.periods import in_years, quarter
from indexpanel.model import (
    ANNUAL_GDP_PER_HOUR,
    GVA,
    OUTPUT_PER_HOUR,
    OUTPUT_PER_WORKER,
    PRE_PANDEMIC_YEAR,
    SERIES_KEYS,
    TOTAL,
)
from indexpanel.operators.growth import growth_rates
from indexpanel.operators.joins import adaptive_join, with_group_summary
from indexpanel.operators.ranking import rank_within_group
from indexpanel.operators.rebase import rebase
from indexpanel.operators.reshape import align_members, annualise, join_to_spine
from indexpanel.operators.series import average_duplicates, lag_by_period
from indexpanel.sources.tables import (
    read_annual_rows,
    read_country_totals,
    read_quarterly_rows,
    quarterly_series,
)


def join_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join output per hour to output per worker and derive the implied hours-per-worker index from their ratio."""
    series_keys = ("country", "industry")
    measures = {"oph": OUTPUT_PER_HOUR, "opw": OUTPUT_PER_WORKER}
    aligned = align_members(
        read_quarterly_rows(spark, data_dir),
        (*series_keys, "period"),
        "variable",
        measures,
        series=series_keys,
    )
    hours_per_worker = rebase_index("opw", "oph").alias("hours_per_worker")
    return aligned.select(
        "country", "industry", quarter(), "oph", "opw", hours_per_worker
    )


def attach_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each industry's GVA to its country's total, using the total's quarters as the date spine."""
    gva = read_quarterly_rows(spark, data_dir).filter(col("variable") == GVA)
    is_total = col("industry") == TOTAL
    return join_to_spine(
        gva.filter(~is_total),
        ("country", "industry"),
        gva.filter(is_total),
        ["country"],
    ).select(
        "country",
        "industry",
        quarter(),
        "value",
        col("spine_value").alias("total_value"),
        rebase_index("value", "spine_value").alias("relative_index"),
    )


def gap_to_benchmark(
    spark: SparkSession,
    data_dir: str,
    *,
    benchmark: str = "US",
    base_year: int = PRE_PANDEMIC_YEAR,
) -> DataFrame:
    """Index each country's totals against a benchmark country. 100 means equal growth since the base year."""

    def get_rebased_totals(*conditions: Column) -> DataFrame:
        series = quarterly_series(
            spark, data_dir, col("industry") == TOTAL, *conditions
        )
        return rebase(
            series, SERIES_KEYS, in_years(base_year), on_missing="null"
        ).filter(col("value").isNotNull())

    benchmark_totals = (
        get_rebased_totals(col("country") == benchmark)
        .filter(col("value") != 0)
        .select("variable", "period", col("value").alias("benchmark_value"))
    )
    relative_index = rebase_index("value", "benchmark_value").alias("relative_index")
    joined = adaptive_join(
        get_rebased_totals(),
        benchmark_totals,
        ("variable", "period"),
        spread_by=["country"],
    )
    return joined.select(
        "country", "variable", quarter(), "value", "benchmark_value", relative_index
    )


def flag_large_moves(
    spark: SparkSession, data_dir: str, *, share: float = 0.5
) -> DataFrame:
    """Flag industries whose absolute GVA growth is at least ``share`` of the maximum for their country and quarter."""
    industry_gva = quarterly_series(
        spark, data_dir, col("variable") == GVA, col("industry") != TOTAL
    )
    abs_growth = F.abs("growth_pct")
    growth = growth_rates(industry_gva, SERIES_KEYS)
    return with_group_summary(
        growth, ("country", "period"), F.max(abs_growth).alias("largest")
    ).select(
        "country",
        "industry",
        quarter(),
        "growth_pct",
        try_divide(abs_growth, "largest").alias("share_of_max"),
        is_large_move("growth_pct", "largest", share).alias("large_move"),
    )


def growth_diffusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the industries with rising and falling GVA per country and quarter, and compute a diffusion index.

    ``diffusion_index`` is the percentage rising plus half the percentage unchanged, so 50 is an even split.
    """
    industry_gva = quarterly_series(
        spark, data_dir, col("variable") == GVA, col("industry") != TOTAL
    )
    return (
        growth_rates(industry_gva, SERIES_KEYS)
        .groupBy("country", quarter())
        .agg(
            count("*").alias("industries"),
            count_if(col("growth_pct") > 0).alias("rising"),
            count_if(col("growth_pct") < 0).alias("falling"),
        )
        .withColumn(
            "diffusion_index",
            50 + 50 * (col("rising") - col("falling")) / col("industries"),
        )
    )


def quarterly_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by descending growth per variable and quarter, with the rank change since the previous quarter."""
    growth = growth_rates(
        quarterly_series(spark, data_dir, col("industry") == TOTAL), SERIES_KEYS
    )
    country_growth = growth.select("variable", "period", "country", "growth_pct")
    return rank_within_group(
        country_growth, ("variable", "period"), [desc("growth_pct"), "country"]
    ).select(
        "variable",
        quarter(),
        "country",
        "growth_pct",
        "position",
        col("group_size").alias("league_size"),
        (lag_by_period("position", ("country", "variable")) - col("position")).alias(
            "places_gained"
        ),
    )


def reconcile_annual_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare annual growth in output per hour between the two panels, which come from different publishers.

    A year of the quarterly panel is included only if all four of its quarters have a value.
    """

    def compute_annual_growth(levels: DataFrame, output_col: str) -> DataFrame:
        growth = growth_rates(levels, ["country"])
        return growth.select(
            "country", col("period").alias("year"), col("growth_pct").alias(output_col)
        )

    annualised = annualise(
        read_country_totals(spark, data_dir, OUTPUT_PER_HOUR), ["country"]
    )
    published = average_duplicates(
        read_annual_rows(spark, data_dir).filter(
            col("variable") == ANNUAL_GDP_PER_HOUR
        ),
        ["country"],
    )
    return (
        compute_annual_growth(annualised, "quarterly_growth")
        .join(compute_annual_growth(published, "annual_growth"), ["country", "year"])
        .withColumn("difference", col("quarterly_growth") - col("annual_growth"))
    )
