"""Streaming jobs that incrementally update tables from the coded feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    make_dt_interval,
    nullif,
    posexplode,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from indexpanel.functions.periods import in_years, quarter, quarter_of_year
from indexpanel.model import PANEL_BASE_YEAR, PANEL_KEY, PRE_PANDEMIC_YEAR
from indexpanel.operators.codes import recode
from indexpanel.operators.growth import with_growth
from indexpanel.operators.rebase import rebase
from indexpanel.operators.series import Keys
from indexpanel.operators.vintages import get_latest_versions, versions_with_previous
from indexpanel.plans.maintain import (
    is_in_panel_scope,
    feed_to_panel_rows,
    stored_panel,
)
from indexpanel.runtime import materialise, run_concurrently
from indexpanel.sources.feeds import GVA_FEED, PRODUCTIVITY_FEED
from indexpanel.sources.store import JobOutput, VersionedTable
from indexpanel.sources.tables import load
from indexpanel.streaming.buckets import BucketedTable
from indexpanel.streaming.repeats import deduplicate_stream
from indexpanel.streaming.runner import (
    append_to,
    run_available_now,
    for_each_batch,
    read_stream,
    upsert_into,
)

_QUARTERS = {f"q{number}": number for number in (1, 2, 3, 4)}

_GROWTH_SCHEMA = (
    "geo string, na_item string, period int, value double, last_update timestamp_ntz, obs_value double, "
    "growth_pct double"
)
_VERSIONS_SCHEMA = (
    "geo string, nace_r2 string, last_update timestamp_ntz, q1 double, q2 double, q3 double, q4 double, "
    "changed_quarters bigint, max_abs_change double"
)


def stream_latest_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest value of every GVA observation into the ``observations`` table.

    A late-arriving older version never overwrites a newer one. Rows with an invalid period are quarantined.
    """
    output = JobOutput(spark, out_dir)
    feed_df = read_stream(output, data_dir, GVA_FEED.table)
    table = output.table("observations")
    keys = (*GVA_FEED.series, "period")
    run_available_now(
        spark,
        upsert_into(
            get_latest_versions(GVA_FEED.observations(feed_df), keys), table, keys
        ),
        append_to(
            GVA_FEED.bad_periods(feed_df),
            output,
            f"quarantine/streamed_{GVA_FEED.table}",
        ),
    )
    return table.read().select(*GVA_FEED.series, quarter(), "value", "last_update")


def stream_panel_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert productivity downloads into the stored quarterly panel, so dashboards don't need a full rebuild.

    A batch updates a quarter in ``quarterly_panel`` only if it has a newer version than any seen before, so a stale or
    duplicate download never overwrites what another job has since written. Each distinct row with an invalid period is
    quarantined, with its occurrence count in ``copies``. The feed is read once for both tables. Returns the panel.
    """
    output = JobOutput(spark, out_dir)
    feed_name = PRODUCTIVITY_FEED.table
    quarantine_table = output.table(f"quarantine/streamed_{feed_name}")

    def build_change_stream() -> DataFrame:
        return _get_updates_and_rejects(
            read_stream(output, data_dir, feed_name),
            load(spark, data_dir, "area_codes"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        materialised_df = materialise(batch_df)
        updates_df = feed_to_panel_rows(
            materialised_df.filter(col("rejected").isNull())
        )
        rejected_df = materialised_df.filter(col("rejected").isNotNull()).select(
            "rejected.*",
            lit("bad_period").alias("reason"),
            "copies",
            xxhash64("rejected").alias("row_hash"),
        )
        upserts = (panel_table, updates_df, PANEL_KEY), (
            quarantine_table,
            rejected_df,
            ("fetch_id", "row_hash"),
        )
        run_concurrently(
            batch_df.sparkSession,
            [partial(_upsert_if_needed, *args) for args in upserts],
        )

    panel_table, changes_df = run_concurrently(
        spark, [partial(stored_panel, output, data_dir), build_change_stream]
    )
    run_available_now(spark, for_each_batch(changes_df, panel_table, process_batch))
    return panel_table.read()


def _get_updates_and_rejects(feed_df: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Emit the observations whose latest version first appears in the current batch, plus the ``rejected`` rows.

    The state stores each latest version with the timestamp of the batch that first delivered it. A batch retried after
    a failure keeps its timestamp, so it emits the same updates.
    """
    is_invalid = col("period").isNull()
    recoded_df = recode(
        PRODUCTIVITY_FEED.dated(feed_df).filter(is_invalid | is_in_panel_scope()),
        "geo",
        "country",
        area_codes,
    )
    negated_batch_ts = -unix_micros(current_timestamp())
    return (
        recoded_df.withColumn("seniority", negated_batch_ts)
        .groupBy(
            "country",
            "na_item",
            "period",
            when(is_invalid, struct(*feed_df.columns)).alias("rejected"),
        )
        .agg(
            F.max(struct("last_update", "value", "seniority")).alias("winner"),
            count("*").alias("copies"),
        )
        .filter(is_invalid | (col("winner.seniority") == negated_batch_ts))
        .select("country", "na_item", "period", "winner.value", "rejected", "copies")
    )


def _upsert_if_needed(table: VersionedTable, rows: DataFrame, keys: Keys) -> None:
    """Upsert ``rows``, skipping the write if it is empty and the table already exists."""
    if not (table.exists() and rows.isEmpty()):
        table.upsert(rows, keys)


def stream_rebased_growth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    base_year: int = PRE_PANDEMIC_YEAR,
) -> DataFrame:
    """Maintain the rebased levels and quarterly growth of every productivity series in ``growth_<base_year>``.

    Revising a base-year value changes the whole series, so each batch recomputes all affected series. The table
    stores the published value alongside the rebased one for that purpose.
    """
    output = JobOutput(spark, out_dir)
    keys = PRODUCTIVITY_FEED.series
    table = BucketedTable(
        spark, f"{output.path}/growth_{base_year}", _GROWTH_SCHEMA, series=keys
    )

    def recompute_growth(batch_df: DataFrame) -> DataFrame:
        combined_df = table.with_stored_series(batch_df).withColumn(
            "value", col("obs_value")
        )
        latest_df = get_latest_versions(combined_df, (*keys, "period")).withColumn(
            "obs_value", col("value")
        )
        return with_growth(rebase(latest_df, keys, in_years(base_year)), keys)

    observations_df = PRODUCTIVITY_FEED.observations(
        read_stream(output, data_dir, PRODUCTIVITY_FEED.table)
    )
    run_available_now(
        spark,
        upsert_into(
            observations_df.select(*keys, "period", "last_update", "obs_value"),
            table,
            keys,
            recompute_growth,
        ),
    )
    return table.read().select(*keys, quarter(), "value", "growth_pct")


def stream_base_year_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    base_year: int = PANEL_BASE_YEAR,
) -> DataFrame:
    """Report the GVA versions that revise a series' base year and so invalidate all values rebased from it.

    The ``versions_<base_year>`` table holds each version's four quarters and how they differ from the previous values;
    the alerts are the rows with at least one change. Versions are ordered by ``last_update``, so a late-arriving one
    may update or retract an alert.
    """
    output = JobOutput(spark, out_dir)
    keys = GVA_FEED.series
    path = f"{output.path}/versions_{base_year}"
    table = BucketedTable(
        spark, path, _VERSIONS_SCHEMA, series=keys, order=["last_update"]
    )

    def get_quarter_value(quarter_no: int) -> Column:
        return when(col("quarter_no") == quarter_no, col("value"))

    def recompute_revisions(batch_df: DataFrame) -> DataFrame:
        unpivoted_df = (
            table.with_stored_series(batch_df)
            .select(
                *keys,
                "last_update",
                posexplode(array(lit(None), *_QUARTERS)).alias("quarter_no", "value"),
            )
            .filter(col("value").isNotNull())
        )
        abs_change = nullif(F.abs(col("value") - col("previous")), lit(0))
        return (
            versions_with_previous(unpivoted_df, (*keys, "quarter_no"))
            .groupBy(*keys, "last_update")
            .agg(
                *[
                    F.max(get_quarter_value(number)).alias(name)
                    for name, number in _QUARTERS.items()
                ],
                count(abs_change).alias("changed_quarters"),
                F.max(abs_change).alias("max_abs_change"),
            )
        )

    base_year_df = (
        GVA_FEED.observations(read_stream(output, data_dir, GVA_FEED.table))
        .filter(in_years(base_year) & col("value").isNotNull())
        .withColumn("quarter_no", quarter_of_year())
        .select(
            *keys,
            "last_update",
            *[
                get_quarter_value(number).alias(name)
                for name, number in _QUARTERS.items()
            ],
        )
    )
    # Include last_update in the upsert key so that merging a series with a long history is spread over many tasks.
    run_available_now(
        spark,
        upsert_into(base_year_df, table, (*keys, "last_update"), recompute_revisions),
    )
    return table.read().filter(col("changed_quarters") > 0).drop(*_QUARTERS)


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each version of each productivity observation to ``archive``, deduplicating across downloads."""
    output = JobOutput(spark, out_dir)
    feed_df = read_stream(output, data_dir, PRODUCTIVITY_FEED.table).drop(
        "fetch_id", "fetched_at"
    )
    run_available_now(spark, append_to(deduplicate_stream(feed_df), output, "archive"))
    return spark.read.schema(feed_df.schema).parquet(f"{output.path}/archive")


def stream_feed_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    late_after_hours: int = 168,
) -> DataFrame:
    """Count the total, null, provisional and late GVA rows per publication date.

    The counts are stored in the ``activity`` table. A row counts towards its publication date however late it arrives.
    """
    output = JobOutput(spark, out_dir)
    table = output.table("activity")
    deadline = col("last_update") + make_dt_interval(hours=lit(late_after_hours))
    activity_df = (
        read_stream(output, data_dir, GVA_FEED.table)
        .groupBy(col("last_update").cast("date").alias("published_on"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("obs_value").isNull()).alias("null_rows"),
            count_if(col("obs_flag") == "p").alias("provisional_rows"),
            count_if(col("fetched_at") > deadline).alias("late_rows"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    run_available_now(spark, upsert_into(activity_df, table, ["published_on"]))
    return table.read()
