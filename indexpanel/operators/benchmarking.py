"""Proportional Denton benchmarking: align a quarterly series with annual values while preserving its movements."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    exists,
    inline,
    isnotnull,
    sort_array,
    struct,
    when,
)

from indexpanel.functions.periods import year_of
from indexpanel.operators.series import Keys
from indexpanel.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def denton_benchmark(quarterly: DataFrame, annual: DataFrame, keys: Keys) -> DataFrame:
    """Compute a ``ratio`` for each positive quarterly ``value`` so that ``value * ratio`` averages to the annual value.

    Both inputs must have one row per series and ``period``. The constraint applies to years with a positive annual
    value and all four quarters, flagged by ``in_benchmark_year``; series with no such year are dropped. The ratios
    minimise the sum of squared differences between consecutive ratios, each divided by the gap in quarters.
    """

    @arrow_udf("array<double>")
    def compute_ratios(series: pa.Array) -> pa.Array:
        columns = [
            column.to_numpy(zero_copy_only=False)
            for column in series.flatten().flatten()
        ]
        offsets = series.offsets.to_numpy()
        ratios = [
            _solve_denton_ratios(*(column[start:stop] for column in columns))
            for start, stop in pairwise(offsets)
        ]
        return pa.ListArray.from_arrays(offsets, np.concatenate(ratios))

    is_positive = col("value") > 0
    targets = annual.filter(is_positive).select(
        *keys, col("period").alias("year"), col("value").alias("target")
    )
    combined = (
        quarterly.filter(is_positive)
        .withColumn("year", year_of())
        .unionByName(targets, allowMissingColumns=True)
    )
    year_window = Window.partitionBy(*keys).orderBy("year").rangeBetween(0, 0)
    return (
        combined.withColumn(
            "target",
            when(
                count("value").over(year_window) == 4, F.max("target").over(year_window)
            ),
        )
        .filter(is_positive)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("period", "value", "target"))).alias(
                "points"
            )
        )
        .filter(exists("points", lambda point: point.target.isNotNull()))
        .select(
            *keys,
            inline(arrays_zip("points", compute_ratios("points"))).alias(
                "point", "ratio"
            ),
        )
        .select(
            *keys,
            "point.period",
            "point.value",
            "ratio",
            isnotnull("point.target").alias("in_benchmark_year"),
        )
    )


def _solve_denton_ratios(
    periods: np.ndarray, values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Solve for the ratios as the most likely random walk under the annual constraints, with one equation per year."""
    year_indices = np.flatnonzero(~np.isnan(targets)).reshape(-1, 4)
    weights = values[year_indices] / values[year_indices].sum(axis=1, keepdims=True)
    elapsed = periods - periods[0]
    covariance = (np.minimum.outer(elapsed, elapsed[year_indices]) * weights).sum(
        axis=2
    )
    system = np.pad(
        (covariance[year_indices] * weights[:, :, None]).sum(axis=1),
        (0, 1),
        constant_values=1.0,
    )
    system[-1, -1] = 0
    *multipliers, level = np.linalg.solve(
        system,
        np.append(targets[year_indices[:, 0]] / values[year_indices].mean(axis=1), 0),
    )
    return level + covariance @ multipliers
