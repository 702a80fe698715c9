"""Tables for the seven charts of a release report, each built from every country's latest file of that kind."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    lit,
    row_number,
    try_divide,
    when,
)

from indexpanel.functions.numbers import (
    is_large_move,
    percent_label,
    round_half_even,
    sign_label,
)
from indexpanel.functions.periods import (
    QuarterRange,
    at_quarter,
    in_quarter_range,
    ordinal,
    parse_quarter,
    quarter,
)
from indexpanel.model import (
    ANCHOR_QUARTER,
    GVA,
    HOURS_WORKED,
    OUTPUT_PER_HOUR,
    REPORT_QUARTER,
)
from indexpanel.operators.growth import PUBLISHED_DECIMALS, growth_rates, filter_to_eras
from indexpanel.operators.ranking import with_global_row_number
from indexpanel.operators.rebase import rebase
from indexpanel.operators.reshape import to_long
from indexpanel.runtime import materialise, run_concurrently
from indexpanel.sources import labelled, releases, sheet_layouts
from indexpanel.sources.files import newest, rejected
from indexpanel.sources.store import JobOutput
from indexpanel.sources.workbooks import decode, read_sheet_rows, workbook_files

# Quarter ranges over which the two estimation methods are compared.
METHOD_ERAS = {
    "pre-COVID": ("2014 Q4", "2019 Q1"),
    "post-COVID": ("2021 Q2", "2025 Q3"),
}

# Countries whose first GDP estimate is provisional regardless of its status flag.
ALWAYS_PROVISIONAL = ("Canada", "Germany")

# Bar width of the largest industry, as a fraction of the bar spacing.
_WIDEST_BAR = 0.9


def contribution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by their published contribution to productivity growth, in ascending order.

    Each row includes a sign, a percentage label and a bar width proportional to the industry's size.
    """
    return _build_contribution_chart(
        read_sheet_rows(newest(workbook_files(spark, data_dir, "contributions")))
    )


def _build_contribution_chart(rows: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file_id")
    return sheet_layouts.contributions(rows).select(
        "country",
        row_number()
        .over(file_window.orderBy("contribution", "industry", "row_no"))
        .alias("position"),
        "industry",
        "contribution",
        "size",
        sign_label("contribution").alias("sign"),
        (try_divide("size", F.max("size").over(file_window)) * _WIDEST_BAR).alias(
            "bar_width"
        ),
        percent_label(col("contribution") * 100).alias("label"),
    )


def growth_breakdown(
    spark: SparkSession, data_dir: str, *, share: float = 0.5
) -> DataFrame:
    """Return each industry's change in output per hour, GVA and hours, ranked by descending productivity growth.

    ``large_move`` flags changes of at least ``share`` of the country's largest absolute change, whose labels fit
    inside their bars.
    """
    return _build_breakdown_chart(
        read_sheet_rows(newest(workbook_files(spark, data_dir, "breakdown"))), share
    )


def _build_breakdown_chart(rows: DataFrame, share: float = 0.5) -> DataFrame:
    file_window = Window.partitionBy("file_id")
    rank_window = file_window.orderBy(
        desc_nulls_last("oph_pct"), asc_nulls_last("industry"), "row_no"
    )
    return sheet_layouts.breakdown(rows).select(
        "country",
        row_number().over(rank_window).alias("position"),
        "industry",
        "oph_pct",
        "gva_pct",
        "hours_reversed_pct",
        is_large_move(
            "oph_pct", F.max(F.abs("oph_pct")).over(file_window), share
        ).alias("large_move"),
        percent_label("oph_pct").alias("label"),
    )


def gdp_growth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's published quarterly GDP growth, in workbook order."""
    return _build_gdp_chart(
        read_sheet_rows(newest(workbook_files(spark, data_dir, "gdp")))
    )


def _build_gdp_chart(rows: DataFrame) -> DataFrame:
    return sheet_layouts.gdp_growth(rows).drop("file_id")


def compare_eras(
    spark: SparkSession,
    data_dir: str,
    *,
    kinds: Sequence[str] = releases.METHOD_KINDS,
    eras: Mapping[str, QuarterRange] = METHOD_ERAS,
) -> DataFrame:
    """Compare quarterly growth under the labour-force (LFS) and payroll (RTI) methods, before and after the pandemic.

    Growth is computed within each era, so the first quarter of an era has no prior value and is dropped.
    """
    methods = {"LFS": releases.LFS, "RTI": releases.RTI}
    files_df = newest(releases.release_files(spark, data_dir, *kinds))
    wide_df = filter_to_eras(
        releases.figures(files_df, methods, carry=("country", "kind")), eras
    )
    long_df = to_long(wide_df, list(methods), "method")
    growth_df = growth_rates(
        long_df, ("file_id", "method", "era"), decimals=PUBLISHED_DECIMALS
    )
    return growth_df.select(
        "country", "kind", "era", "method", quarter(), "value", "growth_pct"
    )


def anchored_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    anchor: str = ANCHOR_QUARTER,
    last_quarter: str = REPORT_QUARTER,
) -> DataFrame:
    """Rebase GVA, hours and output per hour to the ``anchor`` quarter to show how they have diverged since.

    Files with no record for that quarter are quarantined and produce no rows.
    """
    variables = {
        GVA: releases.OUTPUT,
        HOURS_WORKED: releases.LABOUR,
        OUTPUT_PER_HOUR: releases.PRODUCTIVITY,
    }
    files_df = newest(releases.release_files(spark, data_dir, "per_hour"))
    JobOutput(spark, out_dir).quarantine(
        "releases", releases.unusable(files_df, anchor)
    )
    wide_df = releases.figures(files_df, variables, carry=["country"]).filter(
        in_quarter_range((anchor, last_quarter))
    )
    rebased_df = rebase(
        wide_df,
        ["file_id"],
        at_quarter(anchor),
        values=list(variables),
        on_missing="drop",
    )
    return to_long(rebased_df, list(variables), "variable").select(
        "country", "variable", quarter(), "value"
    )


def growth_league(
    spark: SparkSession,
    data_dir: str,
    *,
    league_quarter: str = REPORT_QUARTER,
    provisional: Sequence[str] = ALWAYS_PROVISIONAL,
) -> DataFrame:
    """Rank all countries by one quarter's GDP growth in ascending order, marking provisional values with an asterisk.

    The rank uses the unrounded value and the sign uses the rounded one, so -0.04 is shown as a positive 0.0.
    """
    observations_df = (
        labelled.observations(labelled.labelled_files(spark, data_dir, "gdp_growth"))
        .withColumns({"country": col("area"), "period": parse_quarter("time_period")})
        .filter(at_quarter(league_quarter) & col("country").isNotNull())
    )
    growth_df = labelled.aggregate_from_latest_file(
        observations_df,
        ("country", "period"),
        avg("value").alias("growth"),
        F.max(col("obs_status") == "P").alias("is_provisional"),
    )
    rounded_growth = round_half_even("growth", 1)
    provisional_marker = when(
        col("is_provisional") | col("country").isin(list(provisional)), "*"
    ).otherwise("")
    return with_global_row_number(
        growth_df, [asc_nulls_last("growth"), "country"]
    ).select(
        "country",
        quarter(),
        "position",
        rounded_growth.alias("growth_pct"),
        sign_label(rounded_growth).alias("sign"),
        concat("country", provisional_marker).alias("label"),
    )


def release_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    league_quarter: str = REPORT_QUARTER,
    last_quarter: str | None = None,
) -> DataFrame:
    """Write the seven chart tables of a release for every country, each to ``charts/<name>``.

    The anchored chart ends at ``last_quarter``, which defaults to the later of ``REPORT_QUARTER`` and
    ``league_quarter``. Invalid files are quarantined and affect only that country's rows in the corresponding chart.
    Returns the plotted values read back from all seven tables, with columns ``chart``, ``country``, ``item``,
    ``quarter`` and ``value``.
    """
    # Validate both quarters up front so that a typo fails before any table is overwritten.
    default_last_quarter = max(league_quarter, REPORT_QUARTER, key=ordinal)
    ordinal(last_quarter := last_quarter or default_last_quarter)
    output = JobOutput(spark, out_dir)
    publish_tasks = [
        partial(_publish_workbook_charts, output, data_dir),
        *[
            partial(_publish_method_chart, output, data_dir, kind)
            for kind in releases.METHOD_KINDS
        ],
        partial(_publish_anchored_chart, output, data_dir, last_quarter),
        partial(_publish_league, output, data_dir, league_quarter),
    ]
    return reduce(DataFrame.union, run_concurrently(spark, publish_tasks))


def _publish_chart(
    output: JobOutput, chart: str, table: DataFrame, item: Column, value: str
) -> DataFrame:
    """Write a chart's full table and return its plotted values."""
    published_df = output.publish(f"charts/{chart}", table)
    quarter_col = (
        col("quarter")
        if "quarter" in published_df.columns
        else lit(None).cast("string")
    )
    plotted_df = published_df.select(lit(chart), "country", item, quarter_col, value)
    return plotted_df.toDF("chart", "country", "item", "quarter", "value")


def _publish_workbook_charts(output: JobOutput, data_dir: str) -> DataFrame:
    """Publish the three workbook-based charts, decoding all workbooks in a single pass.

    Workbooks that cannot be read or that produce no chart rows are quarantined.
    """
    chart_specs = {
        "contributions": (_build_contribution_chart, col("industry"), "contribution"),
        "breakdown": (_build_breakdown_chart, col("industry"), "oph_pct"),
        "gdp": (_build_gdp_chart, lit("GDP"), "growth_pct"),
    }
    files_df = newest(workbook_files(output.spark, data_dir, *chart_specs))
    decoded_df = materialise(decode(files_df))
    publish_tasks = [
        partial(
            _publish_chart,
            output,
            kind,
            build_chart(decoded_df.filter(col("kind") == kind)),
            item,
            value,
        )
        for kind, (build_chart, item, value) in chart_specs.items()
    ]
    plotted_df = reduce(DataFrame.union, run_concurrently(output.spark, publish_tasks))

    plotted_keys_df = plotted_df.select(
        col("chart").alias("kind"), "country"
    ).distinct()
    decode_errors_df = decoded_df.select("file_id", "problem").dropna()
    unused_files_df = files_df.join(
        plotted_keys_df, ["kind", "country"], "left_anti"
    ).join(decode_errors_df, "file_id", "left")
    output.quarantine(
        "workbooks", rejected(unused_files_df, coalesce("problem", lit("no_data")))
    )
    return plotted_df


def _publish_method_chart(output: JobOutput, data_dir: str, kind: str) -> DataFrame:
    output.quarantine(
        kind,
        releases.unusable(newest(releases.release_files(output.spark, data_dir, kind))),
    )
    return _publish_chart(
        output,
        kind,
        compare_eras(output.spark, data_dir, kinds=[kind]),
        col("method"),
        "growth_pct",
    )


def _publish_anchored_chart(
    output: JobOutput, data_dir: str, last_quarter: str
) -> DataFrame:
    index_df = anchored_index(
        output.spark, data_dir, output.path, last_quarter=last_quarter
    )
    return _publish_chart(output, "anchored", index_df, col("variable"), "value")


def _publish_league(output: JobOutput, data_dir: str, league_quarter: str) -> DataFrame:
    files_df = labelled.labelled_files(output.spark, data_dir, "gdp_growth")
    output.quarantine("labelled_files", labelled.find_invalid_files(files_df))
    league_df = growth_league(output.spark, data_dir, league_quarter=league_quarter)
    return _publish_chart(output, "league", league_df, col("label"), "growth_pct")
