"""Incremental updates to the stored panel.

Both jobs update the ``quarterly_panel`` table in ``out_dir``, which a previous build may have written. If it does not
exist, it is initialised from the input panel. Only the changes are written, in a single atomic commit, so an
interrupted run leaves either the old table or the new one, never a partial update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from indexpanel.functions.labels import replace_labels
from indexpanel.functions.periods import (
    decimal_year,
    from_decimal_year,
    in_years,
    quarter_label,
)
from indexpanel.model import (
    PANEL_BASE_YEAR,
    PANEL_KEY,
    OUTPUT_PER_HOUR,
    SERIES_KEYS,
    TOTAL,
)
from indexpanel.operators.codes import recode
from indexpanel.operators.joins import aggregate_by_series, upsert_by_key
from indexpanel.operators.rebase import rebase
from indexpanel.operators.series import series_window
from indexpanel.operators.vintages import get_latest_versions
from indexpanel.sources import releases
from indexpanel.sources.feeds import FEED_YEARS, PRODUCTIVITY_FEED, PRODUCTIVITY_ITEMS
from indexpanel.sources.files import newest
from indexpanel.sources.store import JobOutput, VersionedTable
from indexpanel.sources.tables import SCHEMAS, load


def upsert_quarterly_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest productivity feed values into the stored panel, keyed by series and quarter.

    Feed values overwrite stored values, even when null. Duplicate keys in the panel are collapsed to their mean.
    Returns the merged table, with each row's ``previous_value`` and ``action``: inserted, updated or kept.
    """
    table = stored_panel(JobOutput(spark, out_dir), data_dir)
    before = table.read()
    feed_df = feed_to_panel_rows(
        get_latest_by_country(PRODUCTIVITY_FEED.load(spark, data_dir), data_dir)
    )
    from_feed = col("from_feed")
    stored_count = count_if(~from_feed)
    in_feed = F.max(from_feed)
    previous_value, feed_value = (
        avg(when(condition, col("value"))) for condition in (~from_feed, from_feed)
    )
    merged_df = aggregate_by_series(
        before.withColumn("from_feed", lit(False)).unionByName(
            feed_df.withColumn("from_feed", lit(True))
        ),
        SERIES_KEYS,
        PANEL_KEY,
        when(in_feed, feed_value).otherwise(previous_value).alias("value"),
        previous_value.alias("previous_value"),
        when(~in_feed, "kept")
        .when(stored_count == 0, "inserted")
        .otherwise("updated")
        .alias("action"),
        (in_feed | (stored_count > 1)).alias("is_change"),
    )
    changes_df = merged_df.filter("is_change").drop("is_change")
    existing_df = before.withColumns(
        {"previous_value": col("value"), "action": lit("kept")}
    )
    return upsert_by_key(
        existing_df, table.upsert(changes_df, PANEL_KEY), PANEL_KEY
    ).select(
        quarter_label(from_decimal_year("quarter")).alias("quarter"),
        *SERIES_KEYS,
        "value",
        "previous_value",
        "action",
    )


def get_latest_by_country(feed_df: DataFrame, data_dir: str) -> DataFrame:
    """Return the productivity feed's latest ``value`` and ``last_update`` per ``country``, ``na_item`` and ``period``.

    Rows are deduplicated per code before the lookup join, so a hot key cannot skew it. They are deduplicated again
    afterwards, because several codes can map to the same country.
    """
    observations_df = PRODUCTIVITY_FEED.observations(feed_df).filter(
        is_in_panel_scope()
    )
    latest_by_code_df = get_latest_versions(
        observations_df, (*PRODUCTIVITY_FEED.series, "period")
    )
    recoded_df = recode(
        latest_by_code_df,
        "geo",
        "country",
        load(feed_df.sparkSession, data_dir, "area_codes"),
    )
    return get_latest_versions(recoded_df, ("country", "na_item", "period"))


def is_in_panel_scope() -> Column:
    """Return a predicate matching productivity observations whose year and item are included in the panel."""
    return in_years(*FEED_YEARS) & col("na_item").isin(*PRODUCTIVITY_ITEMS)


def feed_to_panel_rows(latest_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`get_latest_by_country` to the panel schema."""
    return _to_panel_rows(
        latest_df.withColumn("variable", replace_labels("na_item", PRODUCTIVITY_ITEMS))
    )


def replace_released_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    base_year: int = PANEL_BASE_YEAR,
) -> DataFrame:
    """Overwrite each country's entire stored output-per-hour series with the one from its latest release.

    A revised base year changes every value, so old and new quarters must not be mixed. Releases that can't be rebased
    are skipped. Returns one row per series with its action (``replaced``, ``added`` or ``kept``), row counts and mean.
    """
    table = stored_panel(JobOutput(spark, out_dir), data_dir)
    files_df = newest(releases.release_files(spark, data_dir, "per_hour"))
    values_df = releases.figures(
        files_df, {"value": releases.PRODUCTIVITY}, carry=["country"]
    )
    rebased_df = (
        rebase(values_df, ["file_id"], in_years(base_year), on_missing="null")
        .withColumn("rebased_values", count("value").over(series_window(["file_id"])))
        .filter(col("rebased_values") > 0)
    )
    before = table.read()
    released = table.upsert(
        _to_panel_rows(rebased_df.withColumn("variable", lit(OUTPUT_PER_HOUR))),
        SERIES_KEYS,
    )
    return _summarise_replacements(before, released, table.read())


def _summarise_replacements(
    before: DataFrame, released: DataFrame, after: DataFrame
) -> DataFrame:
    union_df = after.withColumn("state", lit("after"))
    for state, df in (("before", before), ("released", released)):
        union_df = union_df.unionByName(
            df.select(*SERIES_KEYS, lit(state).alias("state")), allowMissingColumns=True
        )
    rows_before, rows_released, rows_after = (
        count_if(col("state") == state) for state in ("before", "released", "after")
    )
    return union_df.groupBy(*SERIES_KEYS).agg(
        when(rows_released == 0, "kept")
        .when(rows_before == 0, "added")
        .otherwise("replaced")
        .alias("action"),
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        quarter_label(from_decimal_year(F.max("quarter"))).alias("last_quarter"),
        avg("value").alias("mean_value"),
    )


def stored_panel(output: JobOutput, data_dir: str) -> VersionedTable:
    """Return the stored panel table, initialising it from the input panel if it does not exist."""
    table = output.table("quarterly_panel", SCHEMAS["quarterly_panel"])
    if not table.exists():
        table.overwrite(load(output.spark, data_dir, "quarterly_panel"))
    return table


def _to_panel_rows(totals_df: DataFrame) -> DataFrame:
    panel_df = totals_df.withColumns(
        {"quarter": decimal_year(), "industry": lit(TOTAL)}
    )
    return panel_df.select("quarter", "country", "industry", "value", "variable")
