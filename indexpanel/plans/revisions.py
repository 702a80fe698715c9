"""Version history, point-in-time snapshots and revision statistics for the feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    trunc,
    xxhash64,
    zeroifnull,
)

from indexpanel.functions.numbers import percent_change
from indexpanel.functions.periods import quarter, date_to_quarter
from indexpanel.operators.vintages import (
    get_first_and_latest_estimates,
    get_versions_as_of,
    restatements,
    build_value_history,
)
from indexpanel.sources.feeds import GVA_FEED, PRODUCTIVITY_FEED
from indexpanel.sources.store import JobOutput

AUDIT_DATES = ("2024-07-01", "2025-01-01", "2025-07-01")

# Each HyperLogLog sketch has 2 ** _SKETCH_BITS buckets and uses at most 32 KB.
_SKETCH_BITS = 16


def feed_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of every GVA observation, with one row per validity interval of a value.

    Writes the ``history`` table and returns it as read back.
    """
    observations_df = GVA_FEED.observations(GVA_FEED.load(spark, data_dir))
    history_df = build_value_history(observations_df, (*GVA_FEED.series, "period"))
    output_columns = (
        *GVA_FEED.series,
        quarter(),
        "version_no",
        "value",
        "valid_from",
        "valid_to",
    )
    return JobOutput(spark, out_dir).publish(
        "history", history_df.select(*output_columns)
    )


def feed_as_of(
    spark: SparkSession, data_dir: str, *, dates: Sequence[str] = AUDIT_DATES
) -> DataFrame:
    """Return snapshots of the productivity feed as of the start of each date, for auditing past reports."""
    observations_df = PRODUCTIVITY_FEED.observations(
        PRODUCTIVITY_FEED.load(spark, data_dir)
    )
    snapshots_df = get_versions_as_of(
        observations_df,
        (*PRODUCTIVITY_FEED.series, "period"),
        [date.fromisoformat(day) for day in dates],
    )
    return snapshots_df.select(
        "as_of", *PRODUCTIVITY_FEED.series, quarter(), "value", "last_update"
    )


def revision_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and magnitude of percentage revisions from first to latest estimate for each GVA series."""
    observations_df = GVA_FEED.observations(GVA_FEED.load(spark, data_dir))
    revision_pct = percent_change("latest_estimate", "first_estimate")
    return (
        get_first_and_latest_estimates(observations_df, (*GVA_FEED.series, "period"))
        .groupBy(*GVA_FEED.series)
        .agg(
            count("*").alias("observations"),
            count_if(col("latest_estimate") != col("first_estimate")).alias("revised"),
            avg(revision_pct).alias("mean_revision"),
            avg(F.abs(revision_pct)).alias("mean_abs_revision"),
            F.max(F.abs(revision_pct)).alias("max_abs_revision"),
        )
    )


def revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GVA revisions between consecutive publications by area and age, to show when estimates stabilise.

    ``age`` is the number of quarters between the observed quarter and the publication that restated it. Revisions are
    percentages, and only positive observation values are included.
    """
    observations_df = GVA_FEED.observations(GVA_FEED.load(spark, data_dir)).filter(
        col("value") > 0
    )
    return (
        restatements(observations_df, (*GVA_FEED.series, "period"))
        .withColumn("revision", percent_change("value", "previous"))
        .groupBy("geo", (date_to_quarter("last_update") - col("period")).alias("age"))
        .agg(
            count("*").alias("restatements"),
            count_if(col("revision") != 0).alias("revised"),
            avg("revision").alias("mean_revision"),
            avg(F.abs("revision")).alias("mean_abs_revision"),
        )
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct areas, series and observations in the GVA downloads, per month and overall (``all``).

    The feed is scanned once into monthly HyperLogLog sketches, which are merged for the total, so no distinct
    values are shuffled. The standard error is below 1%; ``row_count`` is exact.
    """
    series_keys = ("unit", "s_adj", *GVA_FEED.series)
    keys_by_metric = {
        "areas": ("geo",),
        "series": series_keys,
        "observations": (*series_keys, "time_period"),
    }
    sketch_aggs = [
        hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS).alias(name)
        for name, columns in keys_by_metric.items()
    ]
    monthly_df = (
        GVA_FEED.load(spark, data_dir)
        .groupBy(trunc(col("fetched_at").cast("date"), "month").alias("month"))
        .agg(count("*").alias("row_count"), *sketch_aggs)
        .withColumn("month", substring(col("month").cast("string"), 1, 7))
    )
    total_df = monthly_df.agg(
        lit("all"), zeroifnull(F.sum("row_count")), *map(hll_union_agg, keys_by_metric)
    )
    return monthly_df.union(total_df).withColumns(
        {name: hll_sketch_estimate(name) for name in keys_by_metric}
    )
