"""Harmonise each source into panel rows with standard labels, ``1997 Q3``-style quarters and a 2020 = 100 base.

Each job writes invalid input to ``quarantine/<source>`` under ``out_dir``, along with the rejection reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from indexpanel.functions.labels import replace_labels
from indexpanel.functions.numbers import mean_where
from indexpanel.functions.periods import in_years, ordinal, quarter
from indexpanel.model import PANEL_BASE_YEAR, OUTPUT_PER_HOUR, OUTPUT_PER_WORKER, TOTAL
from indexpanel.operators.codes import recode, label_rules_subquery
from indexpanel.operators.composites import sum_members
from indexpanel.operators.rebase import rebase
from indexpanel.operators.reshape import align_members
from indexpanel.operators.vintages import get_latest_versions
from indexpanel.runtime import estimate_partitions
from indexpanel.sources import releases, sheet_layouts
from indexpanel.sources.feeds import (
    FEED_YEARS,
    GVA_FEED,
    PRODUCTIVITY_FEED,
    PRODUCTIVITY_ITEMS,
    Feed,
)
from indexpanel.sources.files import newest
from indexpanel.sources.store import JobOutput
from indexpanel.sources.tables import load
from indexpanel.sources.workbooks import (
    read_sheet_rows_with_quarantine,
    read_sheet_rows,
    workbook_files,
)

# Maps short variable names to the measure names used in the sector workbooks.
SECTOR_MEASURES = {
    "GVA": "Real value-added output",
    "OPW": "Output per worker",
    "OPH": "Labor productivity",
}


def harmonise_coded_gva(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest GVA feed values, with codes mapped to labels and labels shortened by ``label_rules``.

    Unmapped codes pass through. Rows whose codes map to the same labels are not deduplicated.
    """
    rules_df = load(spark, data_dir, "label_rules")
    df = _read_current_feed(spark, data_dir, out_dir, GVA_FEED)
    df = recode(
        df,
        "geo",
        "country",
        load(spark, data_dir, "area_codes"),
        label_rules_subquery(rules_df, "country"),
    )
    df = recode(
        df,
        "nace_r2",
        "industry",
        load(spark, data_dir, "industry_codes"),
        label_rules_subquery(rules_df, "industry"),
    )
    return df.select(
        quarter(), "country", "industry", lit("GVA").alias("variable"), "value"
    )


def harmonise_coded_productivity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest productivity feed values, with country and measure names. Unmapped codes pass through."""
    df = _read_current_feed(spark, data_dir, out_dir, PRODUCTIVITY_FEED)
    df = recode(df, "geo", "country", load(spark, data_dir, "area_codes"))
    return df.select(
        quarter(),
        "country",
        replace_labels("na_item", PRODUCTIVITY_ITEMS).alias("variable"),
        "value",
    )


def _read_current_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: Feed
) -> DataFrame:
    raw_df = feed.load(spark, data_dir)
    JobOutput(spark, out_dir).quarantine(feed.table, feed.bad_periods(raw_df))
    return get_latest_versions(
        feed.observations(raw_df).filter(in_years(*FEED_YEARS)),
        (*feed.series, "period"),
    )


def harmonise_divisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    base_year: int = PANEL_BASE_YEAR,
) -> DataFrame:
    """Return the published total and the industry composites from each country's latest division workbook.

    A composite is the rebased, unweighted sum of its sections' columns. Rows with a null value are dropped.
    """
    rows = _read_latest_workbooks(spark, data_dir, out_dir, "divisions")
    total_group_df = spark.range(1).select(lit(TOTAL), lit(sheet_layouts.ALL_SECTIONS))
    groups_df = load(spark, data_dir, "section_groups").union(total_group_df)
    return (
        _build_composites(
            rows,
            groups_df,
            base_year,
            estimate_partitions(workbook_files(spark, data_dir)),
        )
        .filter(col("value").isNotNull())
        .select(quarter(), "country", "industry", lit("GVA").alias("variable"), "value")
    )


def composite_index(
    spark: SparkSession, data_dir: str, *, base_year: int = 2022
) -> DataFrame:
    """Build the industry composites for every division workbook in the archive, including superseded releases.

    The output includes ``member_count`` and the raw sum, so that jumps caused by a missing division can be detected.
    """
    rows = read_sheet_rows(workbook_files(spark, data_dir, "divisions"))
    composites_df = _build_composites(
        rows, load(spark, data_dir, "section_groups"), base_year
    )
    return composites_df.select(
        "file_id", "industry", quarter(), "member_count", "summed", "value"
    )


def _build_composites(
    rows: DataFrame,
    groups_df: DataFrame,
    base_year: int,
    num_partitions: int | None = None,
) -> DataFrame:
    sums_df = sum_members(
        sheet_layouts.parse_division_values(rows, num_partitions),
        ("file_id", "country"),
        groups_df,
    )
    values_df = sums_df.withColumn("value", col("summed"))
    return rebase(
        values_df, ("file_id", "industry"), in_years(base_year), on_missing="null"
    )


def harmonise_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    base_year: int = PANEL_BASE_YEAR,
) -> DataFrame:
    """Return output per hour and output per worker from each country's latest pair of release files.

    Each file is rebased independently, then filtered to the quarters present in both files.
    """
    files_df = newest(
        releases.release_files(spark, data_dir, *releases.PRODUCTIVITY_KINDS)
    )
    JobOutput(spark, out_dir).quarantine("releases", releases.unusable(files_df))
    values_df = releases.figures(
        files_df, {"value": releases.PRODUCTIVITY}, carry=("country", "kind")
    )
    rebased_df = rebase(values_df, ["file_id"], in_years(base_year), on_missing="null")
    kind_by_variable = {OUTPUT_PER_HOUR: "per_hour", OUTPUT_PER_WORKER: "per_worker"}
    return (
        align_members(rebased_df, ("country", "period"), "kind", kind_by_variable)
        .unpivot(["country", "period"], list(kind_by_variable), "variable", "value")
        .select(quarter(), "country", lit(TOTAL).alias("industry"), "variable", "value")
    )


def harmonise_period_wide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sector: str = "Business sector",
    units: str = "Index (2017=100)",
    first_quarter: str = "1997 Q1",
    base_year: int = PANEL_BASE_YEAR,
) -> DataFrame:
    """Return one sector's GVA, output per worker and output per hour from each country's latest sector workbook.

    Each quarter with any numeric value for the sector produces all three rows. Duplicate measures are averaged.
    """
    rows = _read_latest_workbooks(spark, data_dir, out_dir, "sectors")
    wide_df = (
        sheet_layouts.parse_sector_values(
            rows, sector, units, estimate_partitions(workbook_files(spark, data_dir))
        )
        .filter(col("period") >= ordinal(first_quarter))
        .groupBy("file_id", "country", "period")
        .agg(
            *[
                mean_where(col("measure") == measure).alias(name)
                for name, measure in SECTOR_MEASURES.items()
            ]
        )
    )
    return (
        rebase(
            wide_df,
            ["file_id"],
            in_years(base_year),
            values=list(SECTOR_MEASURES),
            on_missing="null",
        )
        .unpivot(["country", "period"], list(SECTOR_MEASURES), "variable", "value")
        .select(quarter(), "country", "variable", "value")
    )


def _read_latest_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: str
) -> DataFrame:
    return read_sheet_rows_with_quarantine(
        newest(workbook_files(spark, data_dir, kind)), JobOutput(spark, out_dir), kind
    )
