"""Ingest the full archive of landed files into raw tables, without deduplicating, aggregating or rebasing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    get,
    lit,
    posexplode,
    regexp_substr,
    size,
)

from indexpanel.functions.numbers import parse_number
from indexpanel.functions.periods import in_years, quarter, quarter_label
from indexpanel.runtime import run_concurrently
from indexpanel.sources import labelled, releases
from indexpanel.sources.feeds import FEED_YEARS, FEEDS, Feed
from indexpanel.sources.store import JobOutput
from indexpanel.sources.workbooks import read_sheet_rows_with_quarantine, workbook_files


def scan_release_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all release files into a long-format table: one row per data record and field, with the field's header.

    Files with no data records are quarantined.
    """
    files_df = releases.release_files(spark, data_dir)
    JobOutput(spark, out_dir).quarantine("releases", releases.unusable(files_df))
    return (
        releases.data_records(files_df)
        .select(
            "file_id",
            "record_no",
            "header",
            "period",
            posexplode("fields").alias("at", "text"),
        )
        .filter(col("at") > 0)
        .select(
            "file_id",
            "record_no",
            (col("at") + 1).alias("field_no"),
            get("header", "at").alias("header"),
            quarter(),
            parse_number("text").alias("value"),
        )
    )


def release_preambles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the release metadata that the data scan skips: title, notes, unit, base year and quarter range."""
    return (
        releases.parse_preambles(releases.release_files(spark, data_dir))
        .filter(size("periods") > 0)
        .select(
            "file_id",
            "title",
            "notes",
            "unit",
            regexp_substr("unit", lit("[0-9]{4}")).cast("int").alias("base_year"),
            size("periods").cast("bigint").alias("data_records"),
            quarter_label(array_min("periods")).alias("first_quarter"),
            quarter_label(array_max("periods")).alias("last_quarter"),
        )
    )


def scan_sdmx_coded(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    areas: Sequence[str] | None = None,
) -> DataFrame:
    """Write both coded feeds to CSV and read them back as one table, filtered by unit, adjustment and year.

    All versions and duplicates are retained. ``areas`` restricts the result to the given ``geo`` codes.
    """
    output = JobOutput(spark, out_dir)

    def round_trip_csv(feed: Feed) -> DataFrame:
        landed = output.table(f"downloads/{feed.table}").overwrite(
            feed.load(spark, data_dir), "csv"
        )
        return feed.observations(feed.read_csv(spark, landed.folder), areas).withColumn(
            "feed", lit(feed.name)
        )

    gva_df, productivity_df = run_concurrently(
        spark, [partial(round_trip_csv, feed) for feed in FEEDS]
    )
    return (
        gva_df.unionByName(productivity_df, allowMissingColumns=True)
        .filter(in_years(*FEED_YEARS))
        .select(
            "feed",
            "fetch_id",
            "last_update",
            "geo",
            "nace_r2",
            "na_item",
            quarter(),
            "obs_value",
            "obs_flag",
        )
    )


def scan_sdmx_labelled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read labelled CSV files with any column order into one table. Files missing a required column are quarantined."""
    files_df = labelled.labelled_files(spark, data_dir)
    JobOutput(spark, out_dir).quarantine(
        "labelled_files", labelled.find_invalid_files(files_df)
    )
    return labelled.observations(files_df).drop("released_on")


def scan_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every sheet of every workbook into one row per non-empty cell, preserving the raw cell text.

    Formula cells return their cached result. Unreadable files are quarantined.
    """
    rows = read_sheet_rows_with_quarantine(
        workbook_files(spark, data_dir),
        JobOutput(spark, out_dir),
        "workbooks",
        all_sheets=True,
    )
    return (
        rows.select(
            "file_id",
            "sheet_no",
            "sheet",
            "row_no",
            posexplode("cells").alias("col_no", "cell_text"),
        )
        .filter(col("cell_text").isNotNull())
        .withColumn("col_no", col("col_no") + 1)
    )
