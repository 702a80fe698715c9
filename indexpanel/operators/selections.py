"""Evaluate dashboard selections: rebase, filter to a period range, then return levels or growth rates.

Rebasing comes first, so the base year may lie outside the range, as may the lagged quarter used for growth.
:class:`Selection` evaluates a single request with filters that are pushed down to the scan. A table of selections is
evaluated in one pass over the panel: the ``build_*_requests`` functions return one row per selection and series, with
the series as an array, and :func:`explode_results` expands those into result rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    exists,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from indexpanel.functions.columns import with_pushdown_barrier, case_when
from indexpanel.functions.numbers import percent_change, round_half_even
from indexpanel.functions.periods import (
    decimal_year,
    from_decimal_year,
    in_years,
    ordinal,
    quarter_label,
    quarter_of_year,
)
from indexpanel.model import (
    ANNUAL_SERIES_KEYS,
    PANEL_BASE_YEAR,
    OUTPUT_PER_HOUR,
    SERIES_KEYS,
    TOTAL,
)
from indexpanel.operators.growth import PUBLISHED_DECIMALS, growth_rates
from indexpanel.operators.joins import salted_join, prefilter_by_keys
from indexpanel.operators.rebase import base_from_array, rebase, rebased
from indexpanel.operators.series import (
    Keys,
    collect_series_arrays,
    average_duplicates,
    has_row,
    value_at,
)
from indexpanel.runtime import materialise

# The countries shown before the user selects any.
DEFAULT_COUNTRIES = ("UK", "US", "Germany", "France", "Italy", "Spain")

# The lookback of each view mode, in quarters.
LOOKBACK_PERIODS = {"level": 0, "QoQ": 1, "YoY": 4}


@dataclass(frozen=True)
class Selection:
    """A single dashboard request. The defaults match the dashboard's initial view.

    ``first`` and ``last`` are inclusive quarter labels, or years if ``yearly`` is set; ``None`` means unbounded.
    ``base_year=None`` keeps the stored base.
    """

    countries: Sequence[str] = DEFAULT_COUNTRIES
    industries: Sequence[str] = (TOTAL,)
    variable: str = OUTPUT_PER_HOUR
    first: str | int | None = None
    last: str | int | None = None
    base_year: int | None = PANEL_BASE_YEAR
    view_mode: str = "level"
    yoy_quarter: int | None = None
    yearly: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.countries, str) or isinstance(self.industries, str):
            raise ValueError("countries and industries are lists of names")
        if self.view_mode not in LOOKBACK_PERIODS:
            raise ValueError(
                f"view_mode must be one of {list(LOOKBACK_PERIODS)}, not {self.view_mode!r}"
            )
        if self.view_mode == "YoY" and self.yoy_quarter not in (1, 2, 3, 4):
            raise ValueError("The YoY view needs a yoy_quarter from 1 to 4")

    def quarterly(self, panel: DataFrame) -> DataFrame:
        """Query the quarterly panel, returning the series keys, ``period``, ``value`` and ``growth_pct``."""
        lookback = LOOKBACK_PERIODS[self.view_mode]
        first, last = self._quarters()
        in_base = lit(False) if self.base_year is None else in_years(self.base_year)
        filtered_df = panel.filter(
            (col("variable") == self.variable)
            & col("country").isin(list(self.countries))
            & col("industry").isin(list(self.industries))
            & (col("period").between(first - lookback, last) | in_base)
        )
        series = rebase(
            average_duplicates(filtered_df, SERIES_KEYS), SERIES_KEYS, in_base
        )
        if lookback:
            series = growth_rates(
                series, SERIES_KEYS, periods=lookback, decimals=PUBLISHED_DECIMALS
            )
        else:
            series = series.withColumn("growth_pct", lit(None).cast("double"))
        if self.view_mode == "YoY":
            series = series.filter(quarter_of_year() == self.yoy_quarter)
        return series.filter(
            col("period").between(first, last) & col("value").isNotNull()
        )

    def annual(self, panel: DataFrame) -> DataFrame:
        """Query the annual panel, returning levels of all variables for the selected countries. Null values are kept."""
        in_base = (
            lit(False) if self.base_year is None else col("period") == self.base_year
        )
        series = average_duplicates(
            panel.filter(col("country").isin(list(self.countries))), ANNUAL_SERIES_KEYS
        )
        year_range = _widen_single_year_range(*map(lit, self._years()), panel)
        return rebase(series, ANNUAL_SERIES_KEYS, in_base).filter(
            col("period").between(*year_range)
        )

    def as_columns(self) -> dict[str, Column]:
        """Return the request as literal columns of a selections table, excluding the ID columns."""
        first, last = (
            self._years()
            if self.yearly
            else (period / 4 for period in self._quarters())
        )
        return {
            "frequency": lit("Yearly" if self.yearly else "Quarterly"),
            "range_from": lit(float(first)),
            "range_to": lit(float(last)),
            **{
                name: lit(getattr(self, name)).cast("string")
                for name in ("variable", "view_mode")
            },
            **{
                name: lit(list(getattr(self, name))).cast("array<string>")
                for name in ("countries", "industries")
            },
            **{
                name: lit(getattr(self, name)).cast("int")
                for name in ("base_year", "yoy_quarter")
            },
        }

    def _quarters(self) -> tuple[int, int]:
        return ordinal(self.first or "0000 Q1"), ordinal(self.last or "9999 Q4")

    def _years(self) -> tuple[int, int]:
        return int(self.first or 0), int(self.last or 9999)


def create_selections_df(
    spark: SparkSession, first: Selection, *others: Selection
) -> DataFrame:
    """Create a selections table with IDs starting at 1, pairing each of ``others`` with ``first``."""
    single_row_df = spark.range(1, numPartitions=1)
    selections = single_row_df.selectExpr(
        "1L AS selection_id", "bigint(null) AS first_id"
    ).withColumns(first.as_columns())
    for selection_id, selection in enumerate(others, start=2):
        selections = selections.union(
            single_row_df.select(lit(selection_id), lit(1)).withColumns(
                selection.as_columns()
            )
        )
    return selections


def explode_requested_series(selections: DataFrame) -> DataFrame:
    """Return one row per quarterly selection and requested series, with its ``first`` and ``last`` period."""
    return (
        selections.filter(col("frequency") == "Quarterly")
        .withColumns(
            {
                "first": from_decimal_year("range_from"),
                "last": from_decimal_year("range_to"),
            }
        )
        .withColumn("country", explode(array_distinct("countries")))
        .withColumn("industry", explode(array_distinct("industries")))
        .drop("countries", "industries")
    )


def build_quarterly_requests(
    selections: DataFrame,
    panel: DataFrame,
    id_cols: Keys = ("selection_id",),
    how: str = "inner",
) -> DataFrame:
    """Return one row per quarterly selection and series. ``how="left"`` also keeps series missing from the panel."""
    return _join_series_arrays(
        explode_requested_series(selections),
        id_cols,
        panel,
        SERIES_KEYS,
        periods_per_year=4,
        how=how,
    )


def build_annual_requests(
    selections: DataFrame,
    panel: DataFrame,
    id_cols: Keys = ("selection_id",),
    how: str = "inner",
) -> DataFrame:
    """Like :func:`build_quarterly_requests`, for yearly selections, which show levels of all their countries' variables."""
    requests = (
        selections.filter(col("frequency") == "Yearly")
        .withColumn("country", explode(array_distinct("countries")))
        .drop("countries", "industries", "variable")
    )
    first, last = _widen_single_year_range(
        col("range_from").cast("int"), col("range_to").cast("int"), panel
    )
    return _join_series_arrays(
        requests, id_cols, panel, ANNUAL_SERIES_KEYS, periods_per_year=1, how=how
    ).withColumns(
        {
            "first": first,
            "last": last,
            "industry": lit(TOTAL),
            "view_mode": lit("level"),
        }
    )


def explode_results(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode requests into rows of ``passthrough_cols``, the series keys, ``period``, ``value`` and ``growth_pct``.

    Quarters with no value to plot are dropped, while years with a null value are kept.
    """
    period = col("period")
    return (
        requests.withColumn("period", explode(_periods_in_range()))
        .filter(_is_in_view(period))
        .withColumn("value", with_pushdown_barrier(_rebased_level(period)))
        .withColumn(
            "growth_pct",
            with_pushdown_barrier(
                round_half_even(_growth_pct(period, col("value")), PUBLISHED_DECIMALS)
            ),
        )
        .filter(_is_shown(period, col("value"), col("growth_pct")))
        .select(*passthrough_cols, *SERIES_KEYS, "period", "value", "growth_pct")
    )


def explode_results_ordered(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Like :func:`explode_results`, sorted by selection, series and period, with a ``position`` within each selection.

    Only the requests are sorted, and their cumulative row counts give each result's offset. Counts are summed per
    country and then per selection, so no window partition is larger than a selection's own list of countries or series.
    """
    country_keys = ["selection_id", "country"]
    period = col("period")

    def count_preceding_rows(partition_by: Keys, *order_by: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        ) - col("size")

    with_periods = requests.withColumn(
        "periods",
        with_pushdown_barrier(F.filter(_periods_in_range(), _is_result_period)),
    )
    non_empty_requests = materialise(
        with_periods.withColumn("size", size("periods")).filter(col("size") > 0)
    )
    country_sizes = non_empty_requests.groupBy(*country_keys).agg(
        F.sum("size").alias("size")
    )
    country_offsets = country_sizes.select(
        *country_keys, count_preceding_rows(["selection_id"], "country").alias("offset")
    )
    return (
        non_empty_requests.join(country_offsets, country_keys)
        .repartitionByRange(*country_keys)
        .withColumn(
            "offset",
            col("offset") + count_preceding_rows(country_keys, "industry", "variable"),
        )
        .sortWithinPartitions("selection_id", *SERIES_KEYS)
        .select("*", posexplode("periods").alias("place", "period"))
        .select(
            *passthrough_cols,
            (col("offset") + col("place") + 1).alias("position"),
            *SERIES_KEYS,
            "period",
            _rebased_level(period).alias("value"),
            round_half_even(
                _growth_pct(period, _rebased_level(period)), PUBLISHED_DECIMALS
            ).alias("growth_pct"),
        )
    )


def period_label() -> Column:
    """Format a result's ``period`` as ``1997 Q3`` or ``1997``. Requires the ``frequency`` column."""
    return _by_frequency(quarter_label(), col("period").cast("string")).alias("period")


def period_decimal_year() -> Column:
    """Convert a result's ``period`` to ``decimal_year``, so that quarters and years share one axis."""
    return _by_frequency(decimal_year(), col("period")).alias("decimal_year")


def has_results() -> Column:
    """Check whether :func:`explode_results` would produce any rows for a request."""
    return _any_period(_is_result_period)


def diagnose_requests(requests: DataFrame) -> DataFrame:
    """Return the ``problem`` for each request that has no results or could not be rebased to its base year."""

    def has_value(period: Column) -> Column:
        return value_at(period).isNotNull()

    problem = (
        when(col("values").isNull(), "unknown_series")
        .when(~_any_period(has_value), "empty_range")
        .when(
            ~_any_period(lambda period: has_value(period) & _is_in_view(period)),
            "no_matching_quarter",
        )
        .when(col("base").isNotNull() & col("base.mean").isNull(), "null_base")
        .when(~has_results(), "no_predecessor")
        .when(col("base").isNull() | (col("base.mean") == 0), "not_rebased")
    )
    problems_df = requests.select(
        "selection_id", *SERIES_KEYS, with_pushdown_barrier(problem).alias("problem")
    )
    return problems_df.filter(col("problem").isNotNull())


def _by_frequency(quarterly: Column, yearly: Column) -> Column:
    return when(col("frequency") == "Yearly", yearly).otherwise(quarterly)


def _is_result_period(period: Column) -> Column:
    return _is_in_view(period) & _is_shown(
        period, _rebased_level(period), _growth_pct(period, _rebased_level(period))
    )


def _rebased_level(period: Column) -> Column:
    return rebased(value_at(period), "base")


def _growth_pct(period: Column, level: Column) -> Column:
    lookback = case_when(
        (col("view_mode") == mode, quarters)
        for mode, quarters in LOOKBACK_PERIODS.items()
        if quarters
    )
    return percent_change(level, _rebased_level(period - lookback))


def _is_in_view(period: Column) -> Column:
    return (col("view_mode") != "YoY") | (quarter_of_year(period) == col("yoy_quarter"))


def _is_shown(period: Column, level: Column, growth: Column) -> Column:
    plotted_value = when(col("view_mode") == "level", level).otherwise(growth)
    return when(col("frequency") == "Yearly", has_row(period)).otherwise(
        plotted_value.isNotNull()
    )


def _any_period(predicate: Callable[[Column], Column]) -> Column:
    return coalesce(exists(_periods_in_range(), predicate), lit(False))


def _join_series_arrays(
    requests: DataFrame,
    id_cols: Keys,
    panel: DataFrame,
    keys: Keys,
    *,
    periods_per_year: int,
    how: str,
) -> DataFrame:
    """Join each request to its series array, and add the ``base`` for the request's base year.

    Requests are skewed towards a few series. Each series is therefore collected into a single row once, and only the
    requested periods are exploded, after the join. The large result is never shuffled.
    """
    join_keys = [key for key in keys if key in requests.columns]
    series = collect_series_arrays(prefilter_by_keys(panel, requests, join_keys), keys)
    base_periods = sequence(
        col("base_year") * periods_per_year,
        (col("base_year") + 1) * periods_per_year - 1,
    )
    return salted_join(requests, series, join_keys, id_cols, how).withColumn(
        "base", with_pushdown_barrier(base_from_array(base_periods))
    )


def _periods_in_range() -> Column:
    """Return the periods from ``first`` to ``last``, clamped to the bounds of the series array."""
    first = greatest("first", "start")
    last = least(col("last"), col("start") + size("values") - 1)
    return when(first <= last, sequence(first, last)).otherwise(array())


def _widen_single_year_range(
    first: Column, last: Column, panel: DataFrame
) -> tuple[Column, Column]:
    """Extend a single-year range by one year, since a line chart needs two points.

    Adds the next year, or the previous one if the range is already at the panel's latest year.
    """
    is_latest = last >= panel.agg(F.max("period")).scalar()
    is_single_year = first == last
    return first - (is_single_year & is_latest).cast("int"), last + (
        is_single_year & ~is_latest
    ).cast("int")
