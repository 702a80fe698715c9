"""Precomputed dashboard tables, laid out so that serving a chart reads a single partition.

A *chart* is a selection's points for one industry, and a *line* is a chart's points for one country and variable::

    dashboard_charts/points/slice=.../   all points for one industry, range-partitioned into files by selection
    dashboard_charts/markers/            the event quarters to mark on each chart
    dashboard_charts/_SUCCESS            commit marker for both tables, written last
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    when,
)

from indexpanel.functions.labels import folder_name
from indexpanel.functions.periods import ordinal
from indexpanel.model import SERIES_KEYS
from indexpanel.operators.selections import (
    period_label,
    period_decimal_year,
    explode_results,
)
from indexpanel.plans.dashboard import (
    EVENT_QUARTERS,
    Selections,
    build_all_requests,
    resolve_selections,
)
from indexpanel.runtime import get_shuffle_partitions
from indexpanel.sources.exports import new_edition, read_export, write_part
from indexpanel.sources.store import JobOutput

FOLDER = "dashboard_charts"
POINTS = (
    "selection_id bigint, first_id bigint, country string, industry string, variable string, period string, "
    "decimal_year double, value double, growth_pct double, plotted double, slice string"
)
MARKERS = "selection_id bigint, industry string, period string, decimal_year double"

_CHART = ["selection_id", "industry"]


def publish_dashboard_charts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    selection: Selections = None,
    events: Sequence[str] = EVENT_QUARTERS,
) -> DataFrame:
    """Write the points and markers for one chart per selection and industry, and return a summary of each line.

    ``selection`` is one request, a list of two, or a table of requests; it defaults to the stored ``selections`` table.
    ``plotted`` is the growth rate in growth views and the value otherwise. Quarterly level charts of a single-industry
    selection get markers at the ``events`` where any line has a point. Rerunning replaces both tables together.
    The summary is computed from the written tables and holds each line's point count, axis ranges and chart markers.
    """
    selections = resolve_selections(selection, spark, data_dir)
    export_dir = f"{JobOutput(spark, out_dir).path}/{FOLDER}"
    with new_edition(spark, export_dir) as staging_dir:
        write_part(
            _build_chart_points(selections, data_dir),
            f"{staging_dir}/points",
            "parquet",
            ["slice"],
        )
        points_df = spark.read.schema(POINTS).parquet(f"{staging_dir}/points")
        write_part(
            _markers(points_df, selections, events), f"{staging_dir}/markers", "parquet"
        )
    return _build_chart_lines(*_read_chart_tables(spark, export_dir))


def read_chart(
    spark: SparkSession, out_dir: str, selection_id: int, industry: str
) -> tuple[DataFrame, DataFrame]:
    """Return one published chart's points and markers, scanning only its industry's partition of the points."""
    points_df, markers_df = _read_chart_tables(spark, f"{out_dir}/{FOLDER}")
    chart_filter = (col("selection_id") == selection_id) & (col("industry") == industry)
    partition_filter = col("slice") == folder_name(lit(industry))
    return points_df.filter(partition_filter & chart_filter).drop(
        "slice"
    ), markers_df.filter(chart_filter)


def _read_chart_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    schemas = {"points": POINTS, "markers": MARKERS}
    return [
        read_export(spark, folder, "parquet", schema, part)
        for part, schema in schemas.items()
    ]


def _build_chart_points(selections: DataFrame, data_dir: str) -> DataFrame:
    """Build one row per chart point, clustered by output partition.

    The shuffle happens before the explode, while each line is still one row. Range partitioning lets many tasks write
    the partition for the industry total.
    """
    lines_df = build_all_requests(selections, data_dir).withColumn(
        "slice", folder_name("industry")
    )
    range_cols = ("slice", "selection_id", "country")
    repartitioned_df = lines_df.repartitionByRange(
        get_shuffle_partitions(selections.sparkSession), *range_cols
    )
    points_df = explode_results(
        repartitioned_df, "selection_id", "first_id", "frequency", "view_mode", "slice"
    )
    plotted = (
        when(col("view_mode") == "level", col("value"))
        .otherwise(col("growth_pct"))
        .alias("plotted")
    )
    value_cols = ("value", "growth_pct", plotted)
    return points_df.select(
        "selection_id",
        "first_id",
        *SERIES_KEYS,
        period_label(),
        period_decimal_year(),
        *value_cols,
        "slice",
    )


def _markers(
    points: DataFrame, selections: DataFrame, events: Sequence[str]
) -> DataFrame:
    has_single_industry = size(array_distinct(array_compact("industries"))) == 1
    eligible_df = selections.filter(
        (col("frequency") == "Quarterly")
        & (col("view_mode") == "level")
        & has_single_industry
    )
    event_points_df = points.filter(
        col("decimal_year").isin([ordinal(event) / 4 for event in events])
    )
    return (
        event_points_df.select(*_CHART, "period", "decimal_year")
        .distinct()
        .join(eligible_df, "selection_id", "left_semi")
    )


def _build_chart_lines(points: DataFrame, markers: DataFrame) -> DataFrame:
    lines_df = points.groupBy(
        "selection_id", "first_id", "industry", "country", "variable"
    ).agg(
        count("*").alias("point_count"),
        F.min("decimal_year").alias("from_year"),
        F.max("decimal_year").alias("to_year"),
        F.min("plotted").alias("low"),
        F.max("plotted").alias("high"),
    )
    chart_markers_df = markers.groupBy(*_CHART).agg(
        array_join(sort_array(collect_list("period")), ";").alias("markers")
    )
    return lines_df.join(chart_markers_df, _CHART, "left").select(
        *lines_df.columns, "markers"
    )
