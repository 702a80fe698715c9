"""Pre-build data quality checks for the coded feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from indexpanel.functions.columns import with_pushdown_barrier
from indexpanel.functions.periods import (
    decimal_year,
    in_years,
    parse_quarter,
    quarter,
    quarter_of_year,
    year_of,
)
from indexpanel.operators.joins import adaptive_join
from indexpanel.sources.feeds import FEED_YEARS, FEEDS, GVA_FEED, PRODUCTIVITY_ITEMS
from indexpanel.sources.store import JobOutput
from indexpanel.sources.tables import load


def normalise_quarter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct period label in the feeds and count its rows. Invalid labels parse to null."""
    gva, productivity = (
        feed.load(spark, data_dir).select("time_period") for feed in FEEDS
    )
    return (
        gva.union(productivity)
        .groupBy("time_period")
        .agg(count("*").alias("row_count"))
        .withColumn("period", parse_quarter("time_period"))
        .select(
            "time_period",
            quarter(),
            year_of().alias("year"),
            quarter_of_year().alias("quarter_no"),
            "period",
            decimal_year().alias("decimal_year"),
            "row_count",
        )
    )


def validate_feed_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every row of the GVA feed and return row counts per fetch and status.

    Each row gets the first matching status: ``other_series``, ``bad_period``, ``out_of_range``, ``no_value``,
    ``conflict`` (the same fetch has a different value for the observation) or ``ok``. The ``checked_rows`` table is
    partitioned by status, with valid rows in ``status=ok``. Bad periods and conflicts are quarantined.
    """
    feed = GVA_FEED.load(spark, data_dir)
    rows = feed.withColumn(
        "period", with_pushdown_barrier(parse_quarter("time_period"))
    ).withColumn(
        "status",
        when(~GVA_FEED.is_wanted(), "other_series")
        .when(col("period").isNull(), "bad_period")
        .when(~in_years(*FEED_YEARS), "out_of_range")
        .when(col("obs_value").isNull(), "no_value")
        .otherwise("ok"),
    )
    is_ok = col("status") == "ok"
    observation_keys = ("fetch_id", *GVA_FEED.series, "period")
    conflicts = (
        rows.filter(is_ok)
        .groupBy(*observation_keys)
        .agg((F.min("obs_value") != F.max("obs_value")).alias("differs"))
        .filter("differs")
    )
    status = (
        when(is_ok & col("differs"), "conflict")
        .otherwise(col("status"))
        .alias("status")
    )
    checked = adaptive_join(rows, conflicts, observation_keys, "left").select(
        *feed.columns, status
    )

    output = JobOutput(spark, out_dir)
    written = output.publish("checked_rows", checked, partition_by=["status"])
    output.quarantine(
        GVA_FEED.table, written.filter(col("status").isin("bad_period", "conflict"))
    )
    return written.groupBy("fetch_id", "status").agg(count("*").alias("row_count"))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed codes that need adding to the code lists, with their row counts and first and last fetch times."""

    def summarise_code_usage(df: DataFrame, keys: tuple[str, str]) -> DataFrame:
        by_series = df.groupBy(*keys).agg(
            count("*").alias("rows"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
        return by_series.unpivot(
            ["rows", "first", "last"], list(keys), "dimension", "code"
        )

    def tag_with_dimension(dimension: str, codes: DataFrame) -> DataFrame:
        return codes.select(lit(dimension).alias("dimension"), "code")

    gva, productivity = (
        summarise_code_usage(feed.load(spark, data_dir), feed.series) for feed in FEEDS
    )
    known_codes = (
        tag_with_dimension("geo", load(spark, data_dir, "area_codes"))
        .union(tag_with_dimension("nace_r2", load(spark, data_dir, "industry_codes")))
        .union(
            tag_with_dimension(
                "na_item", spark.tvf.explode(lit(list(PRODUCTIVITY_ITEMS))).toDF("code")
            )
        )
    )
    return (
        gva.union(productivity)
        .groupBy("dimension", "code")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .join(known_codes, ["dimension", "code"], "left_anti")
    )
