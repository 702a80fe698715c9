"""National accounts jobs: chain-linked aggregates, growth decomposition, benchmarking and seasonal adjustment."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    exp,
    explode,
    lit,
    log,
    when,
    zeroifnull,
)

from indexpanel.functions.periods import from_decimal_year, in_years, quarter, year_of
from indexpanel.model import (
    ANNUAL_GDP_PER_HOUR,
    PANEL_BASE_YEAR,
    OUTPUT_PER_HOUR,
    TOTAL,
)
from indexpanel.operators.benchmarking import denton_benchmark
from indexpanel.operators.joins import adaptive_join
from indexpanel.operators.rebase import rebase
from indexpanel.operators.seasons import with_seasonal_factors
from indexpanel.operators.series import (
    Keys,
    average_duplicates,
    lag_by_period,
    series_window,
)
from indexpanel.operators.vintages import pivot_latest_values
from indexpanel.sources.feeds import ADJUSTED, FEED_YEARS, FEEDS, UNADJUSTED, Feed
from indexpanel.sources.store import JobOutput
from indexpanel.sources.tables import read_annual_rows, read_country_totals, load

_FIGURES = ("hours", "nominal_gva", "real_gva")
_ACTIVITY = ("country", "section_letter", "industry")
_COMPOSITE = ("country", "composite")


def build_weighted_composites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    base_year: int = PANEL_BASE_YEAR,
) -> DataFrame:
    """Build chain-linked indices of GVA, hours and output per hour for each total economy and each industry group.

    Volumes at different reference prices are not additive, so each quarter is compared with the previous year, weighted
    by that year's nominal GVA, and the years are chain-linked. An activity is included in a quarter only if it also has
    all four quarters of the previous year. A composite covers the consecutive years around the base year and averages
    100 in the base year. Writes the ``weighted_composites`` table and returns it as read back.
    """
    prev_year_window = (
        Window.partitionBy(*_ACTIVITY).orderBy("year").rangeBetween(-1, -1)
    )
    prev_year_means = {
        f"earlier_{name}": avg(name).over(prev_year_window) for name in _FIGURES
    }
    members_df = (
        _quarterly_levels(spark, data_dir, _ACTIVITY)
        .withColumn("year", year_of())
        .withColumns(
            {**prev_year_means, "earlier_quarters": count("*").over(prev_year_window)}
        )
        .filter(col("earlier_quarters") == 4)
    )
    terms = {
        "member_count": lit(1),
        "volume": col("earlier_nominal_gva")
        * col("real_gva")
        / col("earlier_real_gva"),
        **{
            name: col(name)
            for name in ("earlier_nominal_gva", "hours", "earlier_hours")
        },
    }
    sections_df = members_df.groupBy("country", "section_letter", "period", "year").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    links_df = (
        _explode_to_composites(sections_df, load(spark, data_dir, "section_groups"))
        .groupBy(*_COMPOSITE, "period", "year")
        .agg(
            F.sum("member_count").alias("member_count"),
            (F.sum("volume") / F.sum("earlier_nominal_gva")).alias("gva_link"),
            (F.sum("hours") / F.sum("earlier_hours")).alias("hours_link"),
        )
    )
    index_cols = ("gva_index", "hours_index", "oph_index")
    chained_df = _chain_link(_filter_to_base_year_run(links_df, base_year)).withColumn(
        "oph_index", col("gva_index") / col("hours_index")
    )
    composites_df = rebase(
        chained_df, _COMPOSITE, in_years(base_year), values=index_cols
    ).select(
        "country",
        col("composite").alias("industry"),
        quarter(),
        "member_count",
        *index_cols,
    )
    return JobOutput(spark, out_dir).publish("weighted_composites", composites_df)


def shift_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's year-on-year growth in output per hour into shift-share effects, in percentage points.

    ``within_pct`` is growth within industries, ``between_pct`` the effect of reallocating hours to more or less
    productive industries, and ``interaction_pct`` the effect of reallocating hours to those with growing productivity.
    Only industries with data in both quarters are included, weighted by their nominal GVA in the earlier quarter.
    """
    keys = ("country", "industry")

    def weighted_mean(ratio: Column) -> Column:
        return F.sum(col("earlier_nominal_gva") * ratio) / F.sum("earlier_nominal_gva")

    # An industry's hours share changes by its hours ratio divided by the country's, so one aggregation is enough.
    output_ratio, hours_ratio = (
        col(name) / col(f"earlier_{name}") for name in ("real_gva", "hours")
    )
    total_hours_ratio = F.sum("hours") / F.sum("earlier_hours")
    ratios = (
        weighted_mean(output_ratio) / total_hours_ratio,
        weighted_mean(output_ratio / hours_ratio),
        weighted_mean(hours_ratio) / total_hours_ratio,
    )
    growth, within, between = ((ratio - 1) * 100 for ratio in ratios)
    return (
        _quarterly_levels(spark, data_dir, keys)
        .withColumns(
            {f"earlier_{name}": lag_by_period(name, keys, 4) for name in _FIGURES}
        )
        .filter(col("earlier_hours").isNotNull())
        .groupBy("country", quarter())
        .agg(
            count("*").alias("industry_count"),
            growth.alias("growth_pct"),
            within.alias("within_pct"),
            between.alias("between_pct"),
            (growth - within - between).alias("interaction_pct"),
        )
    )


def benchmark_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each country's quarterly output per hour so that its annual means match the annual panel.

    ``benchmarked`` is the stored ``value`` times the smoothest possible ``ratio`` (proportional Denton). The ratio is
    constant before the first and after the last year that both panels cover. Countries with no such year are omitted.
    """
    annual_df = average_duplicates(
        read_annual_rows(spark, data_dir).filter(
            col("variable") == ANNUAL_GDP_PER_HOUR
        ),
        ["country"],
    )
    ratios_df = denton_benchmark(
        read_country_totals(spark, data_dir, OUTPUT_PER_HOUR), annual_df, ["country"]
    )
    benchmarked = (col("value") * col("ratio")).alias("benchmarked")
    return ratios_df.select(
        "country", quarter(), "value", "ratio", benchmarked, "in_benchmark_year"
    )


def seasonally_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust the feeds' unadjusted series, which the panel excludes, and add the publisher's own values.

    Returns a row for every quarter whose latest unadjusted ``value`` is positive. ``adjusted`` is that value divided by
    the seasonal ``factor``; both are null if the series is too short or sparse to estimate all four factors.
    ``published`` is the publisher's latest adjusted value, if any.
    """
    keys = ("feed", "geo", "item")

    def load_adjusted_and_unadjusted(feed: Feed) -> DataFrame:
        feed_df = replace(feed, adjustments=(ADJUSTED, UNADJUSTED)).observations(
            feed.load(spark, data_dir)
        )
        return feed_df.withColumnRenamed(feed.item, "item").withColumn(
            "feed", lit(feed.name)
        )

    observations_df = reduce(
        DataFrame.unionByName, map(load_adjusted_and_unadjusted, FEEDS)
    ).filter(in_years(*FEED_YEARS))
    conditions = {
        "value": col("s_adj") == UNADJUSTED,
        "published": col("s_adj") == ADJUSTED,
    }
    series_df = pivot_latest_values(
        observations_df, (*keys, "period"), conditions
    ).filter(col("value") > 0)
    adjusted = (col("value") / col("factor")).alias("adjusted")
    return with_seasonal_factors(series_df, keys).select(
        *keys, quarter(), "value", "factor", adjusted, "published"
    )


def _quarterly_levels(spark: SparkSession, data_dir: str, keys: Keys) -> DataFrame:
    """Average hours, nominal GVA and real GVA per key and quarter, using only rows where all three are positive."""
    levels_df = load(spark, data_dir, "industry_levels")
    for name in _FIGURES:
        levels_df = levels_df.filter(col(name) > 0)
    period = from_decimal_year("quarter").alias("period")
    return levels_df.groupBy(*keys, period).agg(
        *(avg(name).alias(name) for name in _FIGURES)
    )


def _explode_to_composites(sections: DataFrame, section_groups: DataFrame) -> DataFrame:
    """Explode each section row into one row for the total and one for each group that the section belongs to."""
    non_total_df = section_groups.filter(col("industry") != TOTAL)
    groups_df = non_total_df.groupBy("section_letter").agg(
        collect_set("industry").alias("groups")
    )
    joined_df = adaptive_join(
        sections, groups_df, ["section_letter"], "left", spread_by=["country"]
    )
    return joined_df.withColumn(
        "composite", explode(array_append(coalesce("groups", array()), TOTAL))
    )


def _filter_to_base_year_run(links: DataFrame, base_year: int) -> DataFrame:
    """Keep the run of consecutive years that contains the base year.

    Runs are found by gaps-and-islands: the year minus its dense rank is constant within a run.
    """
    run_id = col("year") - dense_rank().over(series_window(_COMPOSITE).orderBy("year"))
    base_run_id = F.max(when(col("year") == base_year, col("run"))).over(
        series_window(_COMPOSITE)
    )
    return (
        links.withColumn("run", run_id)
        .withColumn("base_run", base_run_id)
        .filter(col("run") == col("base_run"))
    )


def _chain_link(links: DataFrame) -> DataFrame:
    """Multiply each link by the cumulative product of all earlier years' mean links.

    The product is a sum of logs. Each year's log is split evenly across its rows so that the year is counted once.
    """
    year_window = series_window(_COMPOSITE).orderBy("year")
    current_year_window = year_window.rangeBetween(0, 0)
    prior_years_window = year_window.rangeBetween(Window.unboundedPreceding, -1)
    measures = ("gva", "hours")
    quarter_count = count("*").over(current_year_window)
    log_steps = {
        f"{name}_step": log(avg(f"{name}_link").over(current_year_window))
        / quarter_count
        for name in measures
    }
    levels = {
        name: exp(zeroifnull(F.sum(f"{name}_step").over(prior_years_window)))
        for name in measures
    }
    indices = {f"{name}_index": col(f"{name}_link") * levels[name] for name in measures}
    return links.withColumns(log_steps).withColumns(indices)
