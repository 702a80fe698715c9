"""Metrics computed from the release files. Duplicate quarters within a file are averaged into one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_diff,
    last_day,
    lit,
    ln,
    make_date,
    max_by,
    struct,
    try_divide,
)

from indexpanel.functions.numbers import rebase_index, mean_where
from indexpanel.functions.periods import (
    in_years,
    quarter,
    quarter_label,
    quarter_of_year,
    year_of,
)
from indexpanel.model import PANEL_BASE_YEAR, PRE_PANDEMIC_YEAR
from indexpanel.operators.editions import join_previous_edition, splice_editions
from indexpanel.operators.growth import PUBLISHED_DECIMALS, growth_rates
from indexpanel.operators.rebase import rebase
from indexpanel.operators.reshape import to_long
from indexpanel.operators.series import lag_by_period
from indexpanel.sources.files import newest
from indexpanel.sources.releases import (
    LABOUR,
    LFS,
    METHOD_KINDS,
    OUTPUT,
    PRODUCTIVITY,
    PRODUCTIVITY_KINDS,
    RTI,
    data_records,
    figures,
    release_files,
)

_EDITION = ("country", "kind", "released_on")


def rebase_wide(
    spark: SparkSession, data_dir: str, *, base_year: int = PANEL_BASE_YEAR
) -> DataFrame:
    """Rebase the three measure columns of every productivity release independently, keeping the wide format."""
    measures = {"gva": OUTPUT, "labour": LABOUR, "productivity": PRODUCTIVITY}
    wide_df = figures(release_files(spark, data_dir, *PRODUCTIVITY_KINDS), measures)
    rebased_df = rebase(
        wide_df,
        ["file_id"],
        in_years(base_year),
        values=list(measures),
        on_missing="null",
    )
    return rebased_df.select("file_id", quarter(), *measures)


def growth_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-on-quarter growth of output, labour and productivity for every productivity release."""
    measures = {"output": OUTPUT, "labour": LABOUR, "productivity": PRODUCTIVITY}
    wide_df = figures(release_files(spark, data_dir, *PRODUCTIVITY_KINDS), measures)
    long_df = to_long(wide_df, list(measures), "measure")
    growth_df = growth_rates(
        long_df, ("file_id", "measure"), decimals=PUBLISHED_DECIMALS
    )
    return growth_df.select("file_id", "measure", quarter(), "value", "growth_pct")


def release_q4_growth(
    spark: SparkSession, data_dir: str, *, first_year: int = 2020, last_year: int = 2024
) -> DataFrame:
    """Compute Q4-on-Q4 growth of output per hour from each country's latest release."""
    files_df = newest(release_files(spark, data_dir, "per_hour"))
    q4_df = figures(files_df, {"value": PRODUCTIVITY}, carry=["country"]).filter(
        in_years(first_year - 1, last_year) & (quarter_of_year() == 4)
    )
    growth_df = growth_rates(q4_df, ["file_id"], periods=4, decimals=PUBLISHED_DECIMALS)
    return growth_df.select("country", quarter(), "value", "growth_pct")


def release_headline(
    spark: SparkSession, data_dir: str, *, base_year: int = PRE_PANDEMIC_YEAR
) -> DataFrame:
    """Compute each release's headline figure: its latest productivity level indexed to the base-year mean."""
    return (
        figures(
            release_files(spark, data_dir, *PRODUCTIVITY_KINDS),
            {"value": PRODUCTIVITY},
            carry=("country", "kind"),
        )
        .filter(col("value").isNotNull())
        .groupBy("file_id", "country", "kind")
        .agg(
            quarter_label(F.max("period")).alias("quarter"),
            max_by("value", "period").alias("value"),
            mean_where(in_years(base_year)).alias("base_mean"),
        )
        .withColumn(f"index_{base_year}", rebase_index("value", "base_mean"))
    )


def decompose_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose year-on-year productivity growth in the latest releases into output and labour contributions.

    Contributions are in log points (100 times the log of the ratio) because, unlike percentages, these are additive.
    ``residual_pts`` is the remainder due to rounding or data errors. All six input values must be positive.
    """
    measures = {"output": OUTPUT, "labour": LABOUR, "productivity": PRODUCTIVITY}
    files_df = newest(release_files(spark, data_dir, *PRODUCTIVITY_KINDS))
    log_points = {
        name: (ln(name) - ln(lag_by_period(name, ["file_id"], 4))) * 100
        for name in measures
    }
    return (
        figures(files_df, measures, carry=("country", "kind"))
        .withColumns(log_points)
        .dropna(subset=list(measures))
        .select(
            "country",
            "kind",
            quarter(),
            col("productivity").alias("productivity_pts"),
            col("output").alias("output_pts"),
            (0 - col("labour")).alias("labour_pts"),
            (col("productivity") - col("output") + col("labour")).alias("residual_pts"),
        )
    )


def release_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each publisher's publication lag (quarter end to release) and delivery lag (release to landing).

    Each file is attributed to the latest quarter it contains. Only the first file for each quarter counts, so
    corrections and redeliveries are ignored.
    """
    quarter_end = last_day(make_date(year_of(), quarter_of_year() * 3, lit(1)))
    days_to_publish = date_diff("released_on", quarter_end)
    days_to_land = date_diff("landed_on", "released_on")
    return (
        data_records(release_files(spark, data_dir))
        .groupBy("file_id", "country", "kind", "released_on", "landed_at")
        .agg(F.max("period").alias("period"))
        .groupBy("country", "kind", "period")
        .agg(
            F.min(
                struct("released_on", col("landed_at").cast("date").alias("landed_on"))
            ).alias("first")
        )
        .select("country", "kind", "period", "first.*")
        .groupBy("country", "kind")
        .agg(
            count("*").alias("quarters"),
            avg(days_to_publish).alias("mean_days_to_publish"),
            F.max(days_to_publish).alias("max_days_to_publish"),
            avg(days_to_land).alias("mean_days_to_land"),
            F.max(days_to_land).alias("max_days_to_land"),
        )
    )


def method_gap(
    spark: SparkSession, data_dir: str, *, base_year: int = PRE_PANDEMIC_YEAR
) -> DataFrame:
    """Measure the divergence of the payroll-based index (RTI) from the labour-force index (LFS) since the base year."""
    files_df = newest(release_files(spark, data_dir, *METHOD_KINDS))
    wide_df = figures(files_df, {"lfs": LFS, "rti": RTI}, carry=("country", "kind"))
    rebased_df = rebase(
        wide_df,
        ["file_id"],
        in_years(base_year),
        values=("lfs", "rti"),
        on_missing="null",
    )
    return rebased_df.select(
        "country",
        "kind",
        quarter(),
        "lfs",
        "rti",
        rebase_index("rti", "lfs").alias("relative_index"),
    )


def release_revisions(
    spark: SparkSession, data_dir: str, *, base_year: int = PANEL_BASE_YEAR
) -> DataFrame:
    """Compare each edition's productivity values with those of the previous edition.

    Editions use different base periods, so all are first rebased to ``base_year``. Editions that cannot be rebased
    are skipped.
    """
    editions_df = _editions(spark, data_dir, *PRODUCTIVITY_KINDS)
    rebased_df = rebase(
        editions_df, ["file_id"], in_years(base_year), on_missing="null"
    )
    return join_previous_edition(rebased_df, ("country", "kind")).select(
        *_EDITION,
        "previous_on",
        quarter(),
        "value",
        "previous_value",
        try_divide("value", "previous_value").alias("revision_ratio"),
    )


def splice_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the early quarters missing from each country's latest release by splicing older editions onto it.

    ``released_on`` is the release date of the source edition for each quarter's output per hour.
    """
    editions_df = _editions(spark, data_dir, "per_hour", positive_only=True)
    return splice_editions(editions_df, ["country"]).select(
        "country", quarter(), "value", "released_on"
    )


def _editions(
    spark: SparkSession, data_dir: str, *kinds: str, positive_only: bool = False
) -> DataFrame:
    """Load productivity values from the latest file for each country, kind and release date."""
    files_df = newest(release_files(spark, data_dir, *kinds), per=_EDITION)
    return figures(
        files_df, {"value": PRODUCTIVITY}, carry=_EDITION, positive_only=positive_only
    )
