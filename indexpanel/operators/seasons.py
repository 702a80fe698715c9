"""Seasonal factors for quarterly series, using the ratio-to-moving-average method."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, element_at, median, when

from indexpanel.functions.periods import quarter_of_year
from indexpanel.operators.series import Keys, ordered_series_window, series_window


def with_seasonal_factors(series: DataFrame, keys: Keys) -> DataFrame:
    """Add each quarter's multiplicative seasonal ``factor``. Series must have one positive ``value`` per ``period``.

    Each value is divided by its centred 2x4 moving average: five quarters, with the outer two at half weight. A factor
    is the median ratio for its quarter of the year, normalised so that the four factors average one. All four are null
    if any quarter of the year has no ratio.
    """
    inner_window, outer_window = (
        ordered_series_window(keys).rangeBetween(-half_width, half_width)
        for half_width in (1, 2)
    )
    moving_average = (
        F.sum("value").over(inner_window) + F.sum("value").over(outer_window)
    ) / 8
    ratios_df = series.withColumn(
        "_ratio",
        when(count("value").over(outer_window) == 5, col("value") / moving_average),
    )
    medians = {
        f"_median_{quarter}": median(
            when(quarter_of_year() == quarter, col("_ratio"))
        ).over(series_window(keys))
        for quarter in (1, 2, 3, 4)
    }
    factor = element_at(array(*medians), quarter_of_year()) / (
        sum(map(col, medians)) / 4
    )
    return (
        ratios_df.withColumns(medians)
        .withColumn("factor", factor)
        .drop("_ratio", *medians)
    )
