"""Jobs that build and store the panels. A failed run leaves the previous panel in place and is safe to retry."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from indexpanel.functions.columns import with_pushdown_barrier, case_when
from indexpanel.functions.labels import folder_name, replace_labels
from indexpanel.functions.periods import (
    decimal_year,
    from_decimal_year,
    parse_quarter,
    parse_year,
)
from indexpanel.model import (
    ANNUAL_GDP_PER_HOUR,
    GVA,
    OUTPUT_PER_HOUR,
    OUTPUT_PER_WORKER,
    SERIES_KEYS,
    TOTAL,
)
from indexpanel.operators.codes import recode
from indexpanel.operators.reshape import densify, to_wide_mean
from indexpanel.plans import harmonise
from indexpanel.runtime import materialise, run_concurrently
from indexpanel.sources import labelled
from indexpanel.sources.store import JobOutput
from indexpanel.sources.tables import SCHEMAS, load

QUARTERLY_SOURCES = (
    harmonise.harmonise_coded_gva,
    harmonise.harmonise_coded_productivity,
    harmonise.harmonise_divisions,
    harmonise.harmonise_releases,
    harmonise.harmonise_period_wide,
)

# Maps the abbreviations that some sources use to canonical variable names.
SHORT_NAMES = {"GVA": GVA, "OPH": OUTPUT_PER_HOUR, "OPW": OUTPUT_PER_WORKER}

_CANDIDATE = "candidate"

_PANELS_SCHEMA = "country string, industry string, variable string, period int, value double, freq string, measure string"


def build_quarterly_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the quarterly panel from both feeds, the release files and the workbooks, and store it as CSV.

    The five harmonised sources are unioned without deduplication, so a key present in two of them appears twice. Writes
    the ``quarterly_panel`` table and each source's quarantined records, and returns the panel as read back.
    """
    output = JobOutput(spark, out_dir)
    source_dfs = run_concurrently(
        spark,
        [partial(source, spark, data_dir, output.path) for source in QUARTERLY_SOURCES],
    )
    panel_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    ).select(
        decimal_year(parse_quarter("quarter", strict=True)).alias("quarter"),
        "country",
        coalesce("industry", lit(TOTAL)).alias("industry"),
        "value",
        replace_labels("variable", SHORT_NAMES).alias("variable"),
    )
    return output.publish("quarterly_panel", panel_df, file_format="csv")


def diff_rebuilt_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Rebuild the quarterly panel and report how each series differs from the current panel, for sign-off.

    ``status`` is ``new``, ``dropped``, ``changed`` or ``same``. Null values are ignored, and a quarter is revised if
    its value changed by more than ``tolerance`` index points. The new panel and its quarantined records are staged in
    the ``candidate`` directory, where no other job reads them; :func:`publish_candidate` promotes that panel.
    """
    current_df = load(spark, data_dir, "quarterly_panel").withColumn(
        "build", lit("old")
    )
    candidate_dir = f"{JobOutput(spark, out_dir).path}/{_CANDIDATE}"
    rebuilt_df = build_quarterly_panel(spark, data_dir, candidate_dir).withColumn(
        "build", lit("new")
    )
    combined_df = current_df.union(rebuilt_df).filter(col("value").isNotNull())
    abs_revision = F.abs(col("new") - col("old"))
    added_count, dropped_count, revised_count = map(
        count_if, (~col("has_old"), ~col("has_new"), abs_revision > tolerance)
    )
    status = (
        when(~F.max("has_old"), "new")
        .when(~F.max("has_new"), "dropped")
        .when(added_count + dropped_count + revised_count > 0, "changed")
        .otherwise("same")
    )
    return (
        to_wide_mean(
            combined_df,
            (*SERIES_KEYS, "quarter"),
            "build",
            {"old": "old", "new": "new"},
            series=SERIES_KEYS,
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            status.alias("status"),
            added_count.alias("quarters_added"),
            dropped_count.alias("quarters_dropped"),
            revised_count.alias("quarters_revised"),
            F.max(abs_revision).alias("max_abs_revision"),
        )
    )


def publish_candidate(spark: SparkSession, out_dir: str) -> DataFrame:
    """Promote the panel last staged by :func:`diff_rebuilt_panel` to the ``quarterly_panel`` table in ``out_dir``."""
    candidate_table = JobOutput(spark, f"{out_dir}/{_CANDIDATE}").table(
        "quarterly_panel", SCHEMAS["quarterly_panel"]
    )
    return JobOutput(spark, out_dir).publish(
        "quarterly_panel", candidate_table.read(), file_format="csv"
    )


def build_annual_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the dense country-by-year panel from the labelled annual files, and store it as CSV.

    Each value comes from the latest file that contains its key. Keys duplicated within that file are quarantined and
    get a null value. Writes the ``annual_panel`` table and returns it as read back.
    """
    output = JobOutput(spark, out_dir)
    files_df = labelled.labelled_files(spark, data_dir, "annual_productivity")
    records_df = (
        labelled.observations(files_df)
        .withColumn("period", with_pushdown_barrier(parse_year("time_period")))
        .dropna(subset=["area", "period"])
    )
    latest_df = materialise(
        labelled.aggregate_from_latest_file(
            recode(records_df, "area", "country", load(spark, data_dir, "area_codes")),
            ("country", "period"),
            count("*").alias("records"),
            when(count("*") == 1, F.max("value")).alias("value"),
        )
    )
    duplicates_df = latest_df.filter(col("records") > 1).select(
        "file_id",
        "country",
        col("period").alias("year"),
        "records",
        lit("repeated_key").alias("reason"),
    )
    run_concurrently(
        spark,
        [
            partial(
                output.quarantine,
                "labelled_files",
                labelled.find_invalid_files(files_df),
            ),
            partial(output.quarantine, "annual_figures", duplicates_df),
        ],
    )
    panel_df = densify(latest_df, ["country"]).select(
        col("period").alias("year"),
        "country",
        "value",
        lit(ANNUAL_GDP_PER_HOUR).alias("variable"),
    )
    return output.publish("annual_panel", panel_df, file_format="csv")


def store_and_load_panels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export both panels as CSV for exchange, reload them, and combine them into one Parquet table for queries.

    The ``panels`` table is partitioned by frequency (``Q`` or ``A``) and variable. ``period`` is the quarter ordinal
    or the year. Returns the table as read back.
    """
    output = JobOutput(spark, out_dir)

    def round_trip_csv(name: str) -> DataFrame:
        return output.publish(name, load(spark, data_dir, name), file_format="csv")

    tasks = [
        partial(round_trip_csv, name) for name in ("quarterly_panel", "annual_panel")
    ]
    quarterly_df, annual_df = run_concurrently(spark, tasks)
    quarterly_df = quarterly_df.withColumns(
        {"freq": lit("Q"), "period": from_decimal_year("quarter")}
    )
    annual_df = annual_df.withColumns(
        {"freq": lit("A"), "period": col("year"), "industry": lit(TOTAL)}
    )
    columns = (*SERIES_KEYS, "freq", "period", "value")
    # Deriving a partition directory name per row is slow, so use constants for the known variables.
    known_measure = case_when(
        (col("variable") == name, folder_name(lit(name)))
        for name in (GVA, OUTPUT_PER_HOUR, OUTPUT_PER_WORKER, ANNUAL_GDP_PER_HOUR)
    )
    measure = known_measure.otherwise(folder_name("variable"))
    panels_df = (
        quarterly_df.select(*columns)
        .union(annual_df.select(*columns))
        .withColumn("measure", measure)
    )
    output.table("panels").overwrite(panels_df, partition_by=["freq", "measure"])
    return read_panels(spark, output.path)


def read_panels(
    spark: SparkSession,
    out_dir: str,
    *,
    freq: str | None = None,
    variable: str | None = None,
) -> DataFrame:
    """Read the table written by :func:`store_and_load_panels`, pruning partitions by ``freq`` and ``variable``."""
    panels_df = JobOutput(spark, out_dir).table("panels", schema=_PANELS_SCHEMA).read()
    if freq is not None:
        panels_df = panels_df.filter(col("freq") == freq)
    if variable is not None:
        panels_df = panels_df.filter(
            (col("measure") == folder_name(lit(variable)))
            & (col("variable") == variable)
        )
    return panels_df.select(*SERIES_KEYS, "freq", "period", "value")
