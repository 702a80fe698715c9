"""Dashboard queries: selection results, comparisons, country profiles, event markers and exports."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from indexpanel.functions.columns import with_pushdown_barrier
from indexpanel.functions.labels import folder_name
from indexpanel.functions.periods import (
    QuarterRange,
    decimal_year,
    in_quarter_range,
    in_years,
    ordinal,
    quarter,
)
from indexpanel.model import (
    ANNUAL_SERIES_KEYS,
    DOWNTURN_SPANS,
    GVA,
    PANEL_BASE_YEAR,
    OUTPUT_PER_HOUR,
    OUTPUT_PER_WORKER,
    SERIES_KEYS,
    TOTAL,
)
from indexpanel.operators.joins import salted_join
from indexpanel.operators.ranking import with_global_row_number
from indexpanel.operators.rebase import aggregate_base, rebased
from indexpanel.operators.reshape import to_wide_mean
from indexpanel.operators.selections import (
    Selection,
    build_annual_requests,
    create_selections_df,
    has_results,
    period_label,
    period_decimal_year,
    build_quarterly_requests,
    explode_requested_series,
    explode_results,
    explode_results_ordered,
)
from indexpanel.operators.series import Keys
from indexpanel.runtime import materialise
from indexpanel.sources.exports import export
from indexpanel.sources.store import JobOutput
from indexpanel.sources.tables import read_annual_rows, load, read_quarterly_rows

EVENT_QUARTERS = tuple(chain.from_iterable(DOWNTURN_SPANS))

Selections = Selection | Sequence[Selection] | DataFrame | None


def query_quarterly(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selections = None,
    decimal_years: bool = False,
) -> DataFrame:
    """Return rebased levels, quarter-on-quarter growth or year-on-year growth for quarterly selections.

    ``selection`` is a single selection (``selection_id`` is then null), a list or a DataFrame; it defaults to the
    stored ``selections`` table. Rows with no value to plot are dropped, and growth is rounded to two decimals. With
    ``decimal_years``, ``quarter`` is a number such as 1997.5, for use on a continuous axis.
    """
    panel = read_quarterly_rows(spark, data_dir)
    if isinstance(selection, Selection):
        results = _with_null_selection_id(selection.quarterly(panel))
    else:
        results = explode_results(
            build_quarterly_requests(
                resolve_selections(selection, spark, data_dir), panel
            ),
            "selection_id",
        )
    quarter_col = decimal_year().alias("quarter") if decimal_years else quarter()
    return results.select(
        "selection_id", *SERIES_KEYS, quarter_col, "value", "growth_pct"
    )


def query_annual(
    spark: SparkSession, data_dir: str, *, selection: Selections = None
) -> DataFrame:
    """Return the rebased levels of every series for the countries in each annual selection.

    See :func:`query_quarterly` for ``selection``. A one-year range is widened to two years, and null values are kept.
    """
    panel = read_annual_rows(spark, data_dir)
    if isinstance(selection, Selection):
        results = _with_null_selection_id(selection.annual(panel))
    else:
        results = explode_results(
            build_annual_requests(
                resolve_selections(selection, spark, data_dir), panel
            ),
            "selection_id",
        )
    return results.select(
        "selection_id", *ANNUAL_SERIES_KEYS, col("period").alias("year"), "value"
    )


def _with_null_selection_id(df: DataFrame) -> DataFrame:
    return df.withColumn("selection_id", lit(None).cast("bigint"))


def resolve_selections(
    given: Selections, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the given selections as a DataFrame, or the stored ``selections`` table if ``given`` is None."""
    if given is None:
        return load(spark, data_dir, "selections")
    if isinstance(given, DataFrame):
        return given
    return (
        create_selections_df(spark, given)
        if isinstance(given, Selection)
        else create_selections_df(spark, *given)
    )


def build_all_requests(
    selections: DataFrame,
    data_dir: str,
    ids: Keys = ("selection_id",),
    how: str = "inner",
) -> DataFrame:
    """Return one row per selection and requested series, for both quarterly and annual selections."""
    spark = selections.sparkSession
    quarterly = build_quarterly_requests(
        selections, read_quarterly_rows(spark, data_dir), ids, how
    )
    return quarterly.unionByName(
        build_annual_requests(selections, read_annual_rows(spark, data_dir), ids, how)
    )


def compare_selections(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selections = None,
    decimal_years: bool = False,
) -> DataFrame:
    """Return the results for pairs of selections, flagging which side of the pair each country appears in.

    Side 2 is a selection whose ``first_id`` references side 1. Each keeps its own frequency, base year and view.
    ``country_in`` is ``both``, ``first`` or ``second``, so that two plots can share a legend.
    ``selection`` is a list of two selections or a DataFrame; it defaults to the stored ``selections`` table. With
    ``decimal_years``, ``period`` is a number such as 1997.5, so that both frequencies share one axis.
    """
    selections = resolve_selections(selection, spark, data_dir)
    pairs = selections.alias("second").join(
        selections.alias("first"), col("second.first_id") == col("first.selection_id")
    )
    explode_sides = posexplode(array(struct("first.*"), struct("second.*"))).alias(
        "place", "request"
    )
    exploded = pairs.select(
        col("second.selection_id").alias("second_id"), explode_sides
    )
    sides = materialise(
        exploded.select("second_id", (col("place") + 1).alias("side"), "request.*")
    )

    # Compute the flag while each series is still a single row, to avoid shuffling the much larger exploded results.
    country_window = Window.partitionBy("second_id", "country")
    country_in = (
        when(F.max("side").over(country_window) == 1, "first")
        .when(F.min("side").over(country_window) == 2, "second")
        .otherwise("both")
    )
    requests = build_all_requests(sides, data_dir, ("second_id", "side")).withColumn(
        "is_shown", with_pushdown_barrier(has_results())
    )
    flagged = requests.filter("is_shown").withColumn("country_in", country_in)
    results = explode_results(flagged, "second_id", "side", "frequency", "country_in")
    period = period_decimal_year().alias("period") if decimal_years else period_label()
    return results.select(
        "second_id", "side", *SERIES_KEYS, period, "value", "growth_pct", "country_in"
    )


def mark_events(
    spark: SparkSession,
    data_dir: str,
    *,
    events: Sequence[str] = EVENT_QUARTERS,
    selection: Selections = None,
) -> DataFrame:
    """Count the series with a non-null value at each event quarter within each line chart's range.

    ``events`` defaults to the first and last quarters of the two major downturns. ``selection`` is a single selection,
    a list or a DataFrame; it defaults to the stored ``selections`` table.
    """
    requests = explode_requested_series(
        resolve_selections(selection, spark, data_dir).filter(
            col("view_mode") == "level"
        )
    )
    events_by_series = (
        read_quarterly_rows(spark, data_dir)
        .filter(
            col("quarter").isin([ordinal(event) / 4 for event in events])
            & col("value").isNotNull()
        )
        .groupBy(*SERIES_KEYS)
        .agg(collect_set("period").alias("periods"))
    )
    return (
        salted_join(requests, events_by_series, SERIES_KEYS, ["selection_id"])
        .withColumn("period", explode("periods"))
        .filter(col("period").between(col("first"), col("last")))
        .groupBy("selection_id", quarter())
        .agg(count("*").alias("series_count"))
    )


def country_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    base_year: int = PANEL_BASE_YEAR,
    countries: Sequence[str] | None = None,
    span: QuarterRange | None = None,
) -> DataFrame:
    """Return output per hour, output per worker and total GVA per country and quarter, rebased to ``base_year``.

    ``countries`` and ``span`` (first and last quarter) filter the result. The base year may lie outside the span.
    """
    measures = {"oph": OUTPUT_PER_HOUR, "opw": OUTPUT_PER_WORKER, "gva": GVA}
    totals = read_quarterly_rows(spark, data_dir).filter(col("industry") == TOTAL)
    if countries is not None:
        totals = totals.filter(col("country").isin(list(countries)))

    def rebase_measure(name: str) -> Column:
        return rebased(
            name,
            aggregate_base(in_years(base_year) & col(f"has_{name}"), name, ["country"]),
        ).alias(name)

    wide = to_wide_mean(
        totals, ("country", "period"), "variable", measures, series=["country"]
    )
    profile = wide.select("country", "period", *map(rebase_measure, measures))
    return profile.filter(in_quarter_range(span) if span else lit(True)).select(
        "country", quarter(), *measures
    )


def export_selections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    selection: Selections = None,
) -> DataFrame:
    """Export the results of quarterly or annual selections as UTF-8 CSV with period labels and decimal years.

    ``selection`` is a single selection, a list of two or a DataFrame; it defaults to the stored ``selections`` table.
    ``position`` orders each selection's rows by series and period, and the files are written in that order. Each run
    overwrites the ``selections_export`` directory. Returns the rows read back from the export.
    """
    ids = ("selection_id", "first_id", "frequency")
    requests = build_all_requests(
        resolve_selections(selection, spark, data_dir), data_dir
    )
    results = explode_results_ordered(requests, *ids)
    rows = results.select(
        *ids,
        "position",
        *SERIES_KEYS,
        period_label(),
        period_decimal_year(),
        "value",
        "growth_pct",
    )
    return export(rows, f"{JobOutput(spark, out_dir).path}/selections_export")


def export_default_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    selection: Selection | None = None,
) -> DataFrame:
    """Export a quarterly selection (the default view if omitted) as UTF-8 CSV, sorted by series and quarter.

    Each run overwrites the ``export`` directory. Returns the rows read back from the export.
    """
    selection = selection or Selection()
    if selection.yearly:
        raise ValueError(
            "This export has a column of quarters; export_selections takes yearly selections"
        )
    growth_cols = [] if selection.view_mode == "level" else ["growth_pct"]
    ordered = with_global_row_number(
        selection.quarterly(read_quarterly_rows(spark, data_dir)),
        [*SERIES_KEYS, "period"],
    )
    rows = ordered.select("position", quarter(), *SERIES_KEYS, "value", *growth_cols)
    return export(rows, f"{JobOutput(spark, out_dir).path}/export")


def split_by_industry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    selection: Selections = None,
) -> DataFrame:
    """Write total and composite-industry GVA partitioned by industry, one partition per small-multiple chart.

    If ``selection`` (a single selection, a list or a DataFrame) is given, its results replace the panel as the input.
    Each run overwrites all partitions under ``industry_slices``. Returns each industry's row count, country count and
    value checksum, computed from the written data.
    """
    if selection is None:
        industries = (
            load(spark, data_dir, "section_groups")
            .select("industry")
            .union(spark.range(1).select(lit(TOTAL)))
        )
        gva = load(spark, data_dir, "quarterly_panel").filter(
            (col("variable") == GVA) & col("value").isNotNull()
        )
        rows = gva.join(industries, "industry", "left_semi").select(*gva.columns)
    else:
        requests = build_all_requests(
            resolve_selections(selection, spark, data_dir), data_dir
        )
        results = explode_results(requests, "selection_id", "frequency")
        rows = results.select(
            "selection_id", *SERIES_KEYS, period_label(), "value", "growth_pct"
        )
    # Rebalancing writes a small partition as a single file while still splitting a large one across tasks.
    rebalanced = rows.withColumn("slice", folder_name("industry")).hint(
        "rebalance", "slice"
    )
    return (
        export(
            rebalanced,
            f"{JobOutput(spark, out_dir).path}/industry_slices",
            "parquet",
            partition_by=["slice"],
        )
        .groupBy("industry")
        .agg(
            count("*").alias("row_count"),
            count_distinct("country").alias("country_count"),
            F.sum("value").alias("value_sum"),
        )
    )
